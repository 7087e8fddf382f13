"""Convert land-use model output to the shared reporting template using Spark."""

from landtally.errors import InputError, LandtallyError, LayoutError, SettingsError
from landtally.jobs.reports import run_legacy_report, run_report
from landtally.plans.profiles import Profile, load_profile
from landtally.plans.report import build_report
from landtally.session import build_session
from landtally.sinks.report_csv import read_report
from landtally.sources.layouts import bind_columns, bind_legacy_columns
from landtally.sources.model_output import read_symbol

__all__ = [
    "InputError",
    "LandtallyError",
    "LayoutError",
    "Profile",
    "SettingsError",
    "bind_columns",
    "bind_legacy_columns",
    "build_report",
    "build_session",
    "load_profile",
    "read_report",
    "read_symbol",
    "run_legacy_report",
    "run_report",
]
