"""Exceptions for problems that the user of a job can fix."""


class InputError(ValueError):
    """A setting, request or source is invalid."""


class SchemaError(InputError):
    """A source is missing a declared column or has a column of the wrong type."""


class UnknownModeError(InputError):
    """The requested mode is not defined in the settings."""


class UnknownQueryError(InputError):
    """The requested query is not defined for the mode."""


class ReleaseRefusedError(InputError):
    """A dataset failed a blocking check and was not published."""

    def __init__(self, path: str, failures: dict[str, int]) -> None:
        super().__init__(f"{path} is left as it was, because of these hits: {failures}")
