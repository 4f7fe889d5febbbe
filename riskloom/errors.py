"""Exceptions that abort a job."""


class InputError(ValueError):
    """The input is missing, lacks required columns or cannot be used for training."""


class ModelError(ValueError):
    """A saved model or an int8 artifact is missing, malformed or of the wrong type."""
