"""Exceptions raised by the jobs."""


class JobError(Exception):
    """Base class for actionable job failures, which the CLI logs without a traceback."""


class MissingFilesError(JobError, FileNotFoundError):
    """An input path does not exist or contains no data files."""


class MissingInputError(JobError, ValueError):
    """A required table or column is missing."""


class DataQualityError(JobError, ValueError):
    """The data failed a quality check or pre-publish validation."""


class MissingSettingError(JobError, RuntimeError):
    """A required environment variable or Spark setting is not set."""


class ExportError(JobError, RuntimeError):
    """Connecting or writing to the serving database failed."""
