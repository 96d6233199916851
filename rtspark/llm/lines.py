"""Drop lines that repeat across documents, keeping each where it appears first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rtspark.llm.tables import written

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACE))
    # lower() also changes other alphabets; on pure ASCII both agree and it is faster.
    return (F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare))
            .otherwise(F.translate(bare, UPPER, UPPER.lower())))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shortest: int = 10, documents: int = 2) -> DataFrame:
    """Remove lines whose key stands in at least ``documents`` documents.

    Lines are split at newlines and compared by key (see ``line_key``); keys under
    ``shortest`` code points are never dropped. A dropped key keeps its lines in the
    document with the smallest id. Returns the input columns with the text rejoined from
    the lines that stay, and ``n_lines`` (before dropping) and ``n_dropped``, which replace
    input columns of those names. A null or empty text is one empty line. Rows that share
    an id count as one document; a row without an id neither drops lines nor loses any.

    Only hashes and positions are shuffled to find repeats, summed on the map side first,
    so a line that every document holds costs no more than any other.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    results = {"n_lines", "n_dropped"}
    rest = [c for c in docs.columns if c != text_col and c.lower() not in results]
    rows = docs.select(F.struct(F.lit(1), *[docs[c] for c in rest]).alias("row"),
                       docs[id_col].alias("id"), docs[text_col].alias("text"))
    keyed = (rows.where("id is not null").select("id", F.posexplode(lines).alias("place", "line"))
             .select("id", "place", line_key(F.col("line")).alias("key"))
             .where(F.char_length("key") >= shortest)
             # Two independent 64-bit hashes: one alone would collide among 10^10 lines.
             .select("id", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    keyed = written(keyed, "lines")
    repeated = written(keyed.select("h1", "h2", "id").distinct()
                       .groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("holders"))
                       .where(F.col("holders") >= documents).select("h1", "h2", "first"), "repeated-lines")
    dropped = written(keyed.join(repeated, ["h1", "h2"]).where("id > first")
                      .groupBy("id").agg(F.collect_set("place").alias("dropped")), "dropped-lines")

    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = (F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit("")))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")))
    # Merged at every size: the list of dropped lines grows with the documents.
    return (rows.join(dropped.hint("merge"), "id", "left").withColumn("lines", lines)
            .select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c)
                      for c in docs.columns if c.lower() not in results],
                    F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many lines it has, how many repeat earlier documents, and the
    SHA-256 of what stays."""
    kept = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
