"""Exceptions that abort a job."""


class JobError(Exception):
    """A job's input or output failed validation."""


class SchemaError(JobError):
    """An input table or column is missing, or a column has the wrong type."""


class BadDateError(JobError):
    """An enrollment date could not be parsed in strict mode."""


class MismatchError(JobError):
    """The written records do not match the expected records."""
