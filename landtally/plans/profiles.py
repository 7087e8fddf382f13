"""Report configuration profiles and the five presets."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from landtally.errors import SettingsError
from landtally.functions.labels import ASCII_SPACE, UNICODE_SPACE, Codes
from landtally.operators.rules import Rulebook
from landtally.schema import SCENARIO_PARTS
from landtally.sources.settings import read_filter_lists, read_rulebook
from landtally.vocabulary import DECADES

DEFAULT_MODEL = "LANDMODEL"


@dataclass(frozen=True)
class ConversionConfig:
    """Options for converting facts to template rows.

    ``padding`` is trimmed from labels, and ``label_parts`` are concatenated into the scenario
    name. Totals aggregate all runs of a scenario, unless the run is part of its name or
    ``latest_runs_only`` excludes earlier runs. A ``legacy`` conversion skips trimming, also
    replaces ``World`` inside region names, compares years as strings and applies only the rules
    marked ``in_legacy``.
    """

    padding: str
    label_parts: tuple[str, ...]
    legacy: bool = False
    latest_runs_only: bool = False


STANDARD = ConversionConfig(ASCII_SPACE, SCENARIO_PARTS)
COMPREHENSIVE = ConversionConfig(UNICODE_SPACE, ("allscen3",))
LEGACY = ConversionConfig("", ("allrun", *SCENARIO_PARTS), legacy=True)


@dataclass(frozen=True)
class Profile:
    """The settings of one report. Derive variants with ``dataclasses.replace``.

    The drop lists apply to output codes, so dropping a member does not change its total. An empty
    ``keep_scenario`` keeps all scenarios. The report is written as
    ``<date>_<file_name>_<file_suffix>.csv``. If ``sorted_by_scenario`` is set, the job also
    reports the scenario count.
    """

    rulebook: Rulebook
    conversion: ConversionConfig = STANDARD
    model: str = DEFAULT_MODEL
    years: Sequence[int] = DECADES
    keep_scenario: Codes = ()
    drop_item: Codes = ()
    drop_region: Codes = ()
    drop_variable: Codes = ()
    file_name: str = DEFAULT_MODEL
    file_suffix: str = "template"
    sorted_by_scenario: bool = False

    def for_scenarios(self, scenarios: Sequence[str]) -> "Profile":
        """Return a copy with ``keep_scenario`` overridden, or ``self`` if no scenarios are given."""
        return replace(self, keep_scenario=tuple(scenarios)) if scenarios else self

    def for_latest_runs(self) -> "Profile":
        """Return a copy that reports only the latest run of each scenario."""
        return replace(self, conversion=replace(self.conversion, latest_runs_only=True))

    def with_gas_divisor(self, divisor: float) -> "Profile":
        """Return a copy that divides gas masses by ``divisor``; 0.001 converts Mt to kt."""
        return replace(self, rulebook=self.rulebook.with_divisor("gas", divisor))


_COMPREHENSIVE_OPTIONS = {
    "conversion": COMPREHENSIVE,
    "file_suffix": "comprehensive",
    "sorted_by_scenario": True,
}

# Per-preset overrides of the default profile. Filter lists come from ``report_filters``, except
# that the legacy conversion never filters scenarios.
PRESETS = {
    "standard": {},
    "comprehensive": _COMPREHENSIVE_OPTIONS,
    "baseline": {**_COMPREHENSIVE_OPTIONS, "file_name": "LANDMODEL_WP9"},
    "soc": {
        **_COMPREHENSIVE_OPTIONS,
        "model": "LANDMODEL_SOC",
        "file_name": "LANDMODEL_SOC",
    },
    "legacy": {"conversion": LEGACY, "keep_scenario": ()},
}
COMPREHENSIVE_PRESETS = ("comprehensive", "baseline", "soc")
CURRENT_PRESETS = ("standard", *COMPREHENSIVE_PRESETS)


def load_profiles(
    spark: SparkSession, presets: Sequence[str], settings_dir: str | None = None
) -> dict[str, Profile]:
    """Load the profiles for several presets from a settings folder or the built-in settings."""
    unknown = [preset for preset in presets if preset not in PRESETS]
    if unknown:
        raise SettingsError(
            f"Unknown preset {unknown[0]!r}; choose from {', '.join(PRESETS)}"
        )
    rulebook = read_rulebook(spark, settings_dir)
    filters = read_filter_lists(spark, presets, settings_dir)
    return {
        preset: Profile(rulebook, **filters[preset] | PRESETS[preset])
        for preset in presets
    }


def load_profile(
    spark: SparkSession, preset: str = "standard", settings_dir: str | None = None
) -> Profile:
    """Load the profile for one preset."""
    return load_profiles(spark, [preset], settings_dir)[preset]
