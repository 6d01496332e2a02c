"""Custom exceptions raised by tallyflow."""


class TallyflowError(Exception):
    """Base class for all tallyflow exceptions."""


class DeclarationError(TallyflowError):
    """A declaration or setting is incomplete or inconsistent."""


class MissingInputError(TallyflowError):
    """A required input file or table does not exist."""


class SchemaError(TallyflowError):
    """A dataset's columns do not match the expected schema."""


class AmbiguousMergeError(TallyflowError):
    """Multiple source rows match the same target row in a merge."""


class TargetExistsError(TallyflowError):
    """The write target already exists and must not be overwritten."""


class CheckFailedError(TallyflowError):
    """A data quality check failed."""
