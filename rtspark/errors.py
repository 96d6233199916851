"""Errors for whole-table problems. Problems with one task become issue rows."""


class RtError(Exception):
    """An error carrying a condition code such as ``empty_return``."""

    def __init__(self, code: str, message: str = ""):
        super().__init__(f"{code}: {message}" if message else code)
        self.code = code
