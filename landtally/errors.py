"""Exceptions that abort a job with a user-facing message."""


class LandtallyError(Exception):
    """Base class for errors raised by this library."""


class InputError(LandtallyError):
    """Model output could not be read."""


class MalformedCsvError(InputError):
    """A CSV file has invalid quoting, an unexpected header or the wrong number of fields."""


class LayoutError(LandtallyError):
    """A table's columns do not match any supported layout."""


class SettingsError(LandtallyError):
    """A preset, a settings table or a session setting is missing or inconsistent."""


class ConcurrentWriteError(LandtallyError):
    """Another writer modified the table while this write was being prepared."""
