"""Custom exceptions."""


class SettingError(ValueError):
    """Raised when a job receives an invalid setting or argument, which the message identifies."""
