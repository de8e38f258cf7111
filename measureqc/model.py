"""Table schemas, the input table bundle and the run configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the twelve curation tables and the two optional ones, as Spark DDL.
TABLE_DDL: dict[str, str] = {
    "study": "study_id bigint, study_name string, data_source string, ref_key string",
    "experiment": "experiment_id bigint, study_id bigint, experiment_name string, experiment_notes string",
    "experiment_record": (
        "experiment_record_id bigint, experiment_id bigint, sample_id bigint, "
        "clinical_measurement_id bigint, measurement_method_id bigint, condition_group_id bigint, "
        "curation_status int, measurement_value double, measurement_units string, "
        "measurement_sd double, measurement_sem double, measurement_error string, "
        "last_modified_date timestamp, last_modified_by string, record_notes string"
    ),
    "animal_sample": (
        "sample_id bigint, strain_ont_id string, number_of_animals bigint, sex string, "
        "age_days_from_dob_low_bound bigint, age_days_from_dob_high_bound bigint"
    ),
    "clinical_measurement": (
        "clinical_measurement_id bigint, clinical_measurement_ont_id string, "
        "average_type string, measurement_site string"
    ),
    "measurement_method": "measurement_method_id bigint, measurement_method_ont_id string, method_duration string",
    "experiment_condition": (
        "experiment_condition_id bigint, experiment_record_id bigint, exp_cond_ont_id string, "
        "exp_cond_ordinality int, exp_cond_dur_sec_low_bound double, exp_cond_dur_sec_high_bound double, "
        "exp_cond_assoc_value_min double, exp_cond_assoc_value_max double, exp_cond_assoc_units string"
    ),
    "cond_group_experiment_cond": "condition_group_id bigint, experiment_condition_id bigint",
    "ont_terms": (
        "term_acc string, term string, ont_id string, is_obsolete int, synonyms array<string>, "
        "definition string"
    ),
    "standard_units": "ont_id string, standard_unit string",
    "term_unit_scales": (
        "ont_id string, unit_from string, unit_to string, term_specific_scale double, zero_offset double"
    ),
    "unit_scales": "unit_from string, unit_to string, scale double, zero_offset double",
    "record_export": (
        "experiment_record_id bigint, export_batch bigint, exported_at timestamp, curation_status int, "
        "measurement_value double, measurement_units string, last_modified_date timestamp"
    ),
    "ont_synonyms": "term_acc string, synonym_name string",
}

# Key columns of each table; used for conflict checks when a snapshot is loaded.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "study": ("study_id",),
    "experiment": ("experiment_id",),
    "experiment_record": ("experiment_record_id",),
    "animal_sample": ("sample_id",),
    "clinical_measurement": ("clinical_measurement_id",),
    "measurement_method": ("measurement_method_id",),
    "experiment_condition": ("experiment_condition_id",),
    "ont_terms": ("term_acc",),
    "standard_units": ("ont_id",),
    "unit_scales": ("unit_from", "unit_to"),
}

# Not part of a curation snapshot: the history of exported record versions, and synonyms from sources
# that keep them as rows of their own.
OPTIONAL_TABLES: tuple[str, ...] = ("record_export", "ont_synonyms")

# The twelve tables of a curation snapshot.
TABLE_NAMES: tuple[str, ...] = tuple(name for name in TABLE_DDL if name not in OPTIONAL_TABLES)

# Small catalogs whose size does not grow with the number of records.
CATALOG_TABLES: tuple[str, ...] = ("ont_terms", "standard_units", "term_unit_scales", "unit_scales")

RECORD_COLUMNS: tuple[str, ...] = tuple(
    part.strip().split(" ")[0] for part in TABLE_DDL["experiment_record"].split(",")
)
SAMPLE_COLUMNS: tuple[str, ...] = tuple(
    part.strip().split(" ")[0] for part in TABLE_DDL["animal_sample"].split(",")
)


def schema_of(table: str) -> StructType:
    """The declared schema of ``table`` as a ``StructType``."""
    return StructType.fromDDL(TABLE_DDL[table])


# Studies whose legacy records are exempt from the grouped duration audit and the duplicate
# search: 14, 21, 22, 41, 381, 401, 421, 441, 461, 481, 482, 522, 526, 527, 528, 529, 717.
DEFAULT_EXEMPT_STUDIES: tuple[int, ...] = (
    14, 21, 22, 41, 381, 401, 421, 441, 461, 481, 482, 522, 526, 527, 528, 529, 717,
)


@dataclass(frozen=True)
class QcConfig:
    """Parameters of the checks; the defaults are the curation site's rules."""

    active_statuses: tuple[int, ...] = (35, 40)
    curated_status: int = 40
    in_progress_status: int = 30
    strain_audit_skip_status: int = 50
    duration_term: str = "XCO:0000022"  # controlled sodium diet
    min_seconds: float = 60.0
    exempt_studies: tuple[int, ...] = DEFAULT_EXEMPT_STUDIES
    strain_prefix: str = "RS:"
    synonym_prefix: str = "strain id"
    base_url: str = "https://example.org/records?act=edit"


@dataclass(frozen=True)
class Tables:
    """The input tables of one run, loaded on first use.

    ``loader`` maps a table name to its DataFrame. ``replace`` returns a bundle in which some
    tables are swapped for new DataFrames, which is how a job hands corrected tables to the
    next step without mutating anything. ``records_current`` says the record table is
    already cleaned (one row per record, '' stored as NULL), as in a written snapshot, so the
    checks skip their deduplication shuffle.
    """

    loader: Callable[[str], DataFrame]
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    _cache: dict = field(default_factory=dict, compare=False, repr=False)
    records_current: bool = False

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in TABLE_DDL:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = self.loader(name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        return self[name]

    def replace(self, records_current: bool | None = None, **tables: DataFrame) -> "Tables":
        """Swap tables. A new record table is taken as raw unless ``records_current`` says
        otherwise."""
        unknown = set(tables) - set(TABLE_DDL)
        if unknown:
            raise KeyError(f"unknown tables: {sorted(unknown)}")
        merged = dict(self.overrides)
        merged.update(tables)
        if records_current is None:
            records_current = self.records_current and "experiment_record" not in tables
        return Tables(self.loader, merged, self._cache, records_current)

    @staticmethod
    def of(frames: Mapping[str, DataFrame], records_current: bool = False) -> "Tables":
        """A bundle over DataFrames that already exist, e.g. built in memory."""

        def missing(name: str) -> DataFrame:
            raise KeyError(f"table {name} was not provided")

        return Tables(missing, dict(frames), records_current=records_current)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schema_of(name))


def tables_from_rows(spark: SparkSession, rows: Mapping[str, Iterable[tuple]]) -> Tables:
    """A bundle built from Python rows; tables not given are empty. Meant for small examples."""
    frames = {}
    for name in TABLE_DDL:
        frames[name] = spark.createDataFrame(list(rows.get(name, [])), schema_of(name))
    return Tables.of(frames)
