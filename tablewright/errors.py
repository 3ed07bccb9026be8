"""Custom exceptions raised by tablewright."""


class TablewrightError(Exception):
    """Base class for all tablewright exceptions."""


class ConfigError(TablewrightError, ValueError):
    """A model, check or project has an invalid configuration."""


class KeyViolation(TablewrightError):
    """A unique key has duplicate or missing values."""


class StaleChanges(TablewrightError):
    """A history table was modified after its change set was computed."""


class SchemaChangeError(TablewrightError):
    """A batch was rejected because its schema is incompatible with the target table."""

    def __init__(self, message: str, columns: tuple[str, ...]):
        super().__init__(message)
        self.columns = columns


class BuildFailed(TablewrightError):
    """At least one step of a project build failed."""
