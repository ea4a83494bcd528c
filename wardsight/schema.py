"""Chart column definitions, model feature groups, and input table schemas."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PATIENT_COL = "patient_id"
LINE_COL = "line_no"
LABEL_COL = "sepsis_label"
DATA_SETS = ("train", "test")

# Maps each chart column, in table order, to its header name in chart files.
COLUMN_TO_HEADER = {
    "hr": "HR",
    "o2sat": "O2Sat",
    "temp_c": "Temp",
    "sbp": "SBP",
    "map_mmhg": "MAP",
    "resp": "Resp",
    "bun": "BUN",
    "calcium": "Calcium",
    "creatinine": "Creatinine",
    "glucose": "Glucose",
    "magnesium": "Magnesium",
    "hct": "Hct",
    "hgb": "Hgb",
    "wbc": "WBC",
    "potassium": "Potassium",
    "platelets": "Platelets",
    "dbp": "DBP",
    "etco2": "EtCO2",
    "lactate": "Lactate",
    "troponin": "Troponin",
    "age": "Age",
    "gender": "Gender",
    "hosp_adm_time": "HospAdmTime",
    "iculos": "ICULOS",
    "sepsis_label": "SepsisLabel",
}
CHART_COLUMNS = tuple(COLUMN_TO_HEADER)

VITALS = ("hr", "o2sat", "temp_c", "sbp", "map_mmhg", "resp")
LABS = ("bun", "calcium", "creatinine", "glucose", "magnesium", "hct", "hgb", "wbc")
SIGNALS = (*VITALS, *LABS)
PROFILED_SIGNALS = (*SIGNALS, "potassium", "platelets")
MEASUREMENTS = (*PROFILED_SIGNALS, "dbp", "etco2", "lactate", "troponin")

COHORT_COLUMNS = ("age_group", "gender")
STATIC_COLUMNS = (*COHORT_COLUMNS, "iculos", LABEL_COL)
SCALED_FEATURES = (*SIGNALS, "iculos_scaled")
FEATURES = (*SCALED_FEATURES, *COHORT_COLUMNS)

# Bin edges for age (years, right-closed), length of stay (hours, left-closed) and z-score (left-closed).
AGE_BIN_EDGES = (0, 18, 30, 50, 70, 90, 100)
STAY_BIN_EDGES = (0, 30, 55, 400)
Z_SCORE_BIN_EDGES = (-4, -1, -0.1, 0.1, 1, 4)

AGE_GROUPS = range(len(AGE_BIN_EDGES) - 1)
GENDERS = (0, 1)
STAY_BANDS = ("short", "medium", "long")

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def filter_measurement_columns(column_names: Iterable[str]) -> tuple[str, ...]:
    """Return the column names that are in `MEASUREMENTS`, in table order."""
    return tuple(filter(set(column_names).__contains__, MEASUREMENTS))


def get_feature_columns(signals: Iterable[str]) -> tuple[str, ...]:
    """Return the feature columns for a model trained on the given signals."""
    return (*signals, "iculos_scaled", *COHORT_COLUMNS)


def build_cohort_means_schema(signals: Iterable[str]) -> StructType:
    """Build the schema for the cohort means used to impute the given signals."""
    return build_schema(age_group=INT, gender=INT, **dict.fromkeys(signals, DOUBLE))


CHART_COLUMN_TYPES = dict.fromkeys(CHART_COLUMNS, DOUBLE) | {
    "gender": INT,
    "iculos": LONG,
    LABEL_COL: INT,
}

CHART_LINES_SCHEMA = build_schema(patient_id=TEXT, line_no=LONG, **CHART_COLUMN_TYPES)
MERGED_LINES_SCHEMA = build_schema(
    folder=TEXT, patient_id=TEXT, line_no=LONG, **CHART_COLUMN_TYPES
)
CHART_FILES_SCHEMA = build_schema(file_path=TEXT, modified_at=INSTANT, file_text=TEXT)
CHART_UPLOADS_SCHEMA = build_schema(
    upload_id=LONG, file_path=TEXT, uploaded_at=INSTANT, file_text=TEXT
)
FEED_MESSAGES_SCHEMA = build_schema(
    message_id=LONG,
    sent_at=INSTANT,
    charted_at=INSTANT,
    patient_id=TEXT,
    line_no=LONG,
    **CHART_COLUMN_TYPES,
)
SCORED_PATIENTS_SCHEMA = build_schema(
    run_name=TEXT,
    patient_id=TEXT,
    age_group=INT,
    gender=INT,
    iculos=LONG,
    sepsis_label=INT,
    **dict.fromkeys(SCALED_FEATURES, DOUBLE),
    predicted=INT,
)
COHORT_MEANS_SCHEMA = build_cohort_means_schema(SIGNALS)
SCALER_SCHEMA = build_schema(feature=TEXT, center=DOUBLE, spread=DOUBLE)
TREE_NODES_SCHEMA = build_schema(
    model_name=TEXT,
    tree_no=LONG,
    node_no=LONG,
    feature=TEXT,
    threshold=DOUBLE,
    left_no=LONG,
    right_no=LONG,
    missing_left=BOOLEAN,
    leaf_value=DOUBLE,
    gain=DOUBLE,
    cover=DOUBLE,
    right_categories=LONG,
)
