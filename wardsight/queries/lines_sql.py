"""DuckDB reference SQL for the line queries, plus SQL builders shared with other modules.

The SQL implements the definitions directly, with one window partition per patient, to provide an
independent check of the library's segmented and pre-aggregated plans.
"""

from collections.abc import Iterable

from wardsight.schema import CHART_COLUMNS, MEASUREMENTS, SIGNALS


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Format the template with each column name as ``{0}`` and join the results."""
    return separator.join(template.format(column) for column in columns)


FINITE_COLUMNS_SQL = render_per_column(
    "IF(isfinite({0}), {0}, NULL) AS {0}", CHART_COLUMNS
)
AGE_GROUP_SQL = """CASE WHEN age <= 0 THEN NULL WHEN age <= 18 THEN 0 WHEN age <= 30 THEN 1 WHEN age <= 50 THEN 2
    WHEN age <= 70 THEN 3 WHEN age <= 90 THEN 4 WHEN age <= 100 THEN 5 END"""

TRAIN_LINES_SQL = f"SELECT patient_id, line_no, {FINITE_COLUMNS_SQL} FROM train_hours"
TEST_LINES_SQL = f"SELECT patient_id, line_no, {FINITE_COLUMNS_SQL} FROM test_hours"


def build_windows_sql(partition_keys: str = "patient_id") -> str:
    """Build a WINDOW clause with ordered, cumulative, reverse cumulative and whole-partition windows."""
    return f"""WINDOW chart AS (PARTITION BY {partition_keys} ORDER BY line_no),
        so_far AS (PARTITION BY {partition_keys} ORDER BY line_no ROWS UNBOUNDED PRECEDING),
        from_here AS (PARTITION BY {partition_keys} ORDER BY line_no DESC ROWS UNBOUNDED PRECEDING),
        whole AS (PARTITION BY {partition_keys})"""


def build_run_numbers_sql(lines_sql: str, partition_keys: str = "patient_id") -> str:
    """Build SQL that adds ``run_no``, which numbers each run of consecutive equal labels."""
    return f"""SELECT * EXCLUDE (starts), CAST(sum(starts::INT) OVER so_far AS BIGINT) AS run_no
        FROM (SELECT *, coalesce(sepsis_label != lag(sepsis_label) OVER chart, true) AS starts
              FROM ({lines_sql}) {build_windows_sql(partition_keys)})
        {build_windows_sql(partition_keys)}"""


def build_truncation_sql(lines_sql: str, partition_keys: str = "patient_id") -> str:
    """Build SQL that truncates each chart at its label onset."""
    return f"""SELECT * EXCLUDE (run_no) FROM ({build_run_numbers_sql(lines_sql, partition_keys)}) {build_windows_sql(partition_keys)}
        QUALIFY CASE WHEN max(run_no) OVER whole = 2 THEN line_no <= min(IF(run_no = 2, line_no, NULL)) OVER whole
                     WHEN first_value(sepsis_label) OVER so_far = 1 THEN line_no = min(line_no) OVER whole
                     ELSE true END"""


def build_patient_fill_sql(lines_sql: str, partition_keys: str = "patient_id") -> str:
    """Build SQL that forward-fills and then backward-fills the model columns for each patient."""
    fill_template = "coalesce(last_value({0} IGNORE NULLS) OVER so_far, last_value({0} IGNORE NULLS) OVER from_here) AS {0}"
    return f"""SELECT {partition_keys}, line_no, {render_per_column(fill_template, (*SIGNALS, "age", "age_group", "gender"))}, iculos, sepsis_label
        FROM (SELECT *, {AGE_GROUP_SQL} AS age_group FROM ({lines_sql})) {build_windows_sql(partition_keys)}"""


def build_cohort_means_sql(filled_sql: str) -> str:
    """Build SQL that averages each signal by non-null age group and gender."""
    return f"""SELECT age_group, gender, count(*) AS line_count, {render_per_column("avg({0}) AS {0}", SIGNALS)}
        FROM ({filled_sql}) WHERE age_group IS NOT NULL AND gender IS NOT NULL GROUP BY age_group, gender"""


def build_cohort_imputation_sql(filled_sql: str, means_sql: str) -> str:
    """Build SQL that imputes the remaining null signal values with the cohort mean."""
    return f"""SELECT line.* REPLACE ({render_per_column("coalesce(line.{0}, cohort.{0}) AS {0}", SIGNALS)})
        FROM ({filled_sql}) line LEFT JOIN ({means_sql}) cohort
        ON line.age_group = cohort.age_group AND line.gender = cohort.gender"""


def build_last_ten_lines_sql(lines_sql: str, partition_keys: str = "patient_id") -> str:
    """Build SQL that selects the last ten rows of each chart, numbered from the most recent."""
    return f"""SELECT *, CAST(row_number() OVER from_here AS INT) AS from_end FROM ({lines_sql}) {build_windows_sql(partition_keys)}
        QUALIFY from_end <= 10"""


ONSET_CUT_SQL = build_truncation_sql(TRAIN_LINES_SQL)
CUT_TEST_LINES_SQL = build_truncation_sql(TEST_LINES_SQL)

LABEL_RUNS_SQL = f"""
SELECT patient_id, run_no, max(sepsis_label) AS sepsis_label, min(line_no) AS first_line, max(line_no) AS last_line,
       count(*) AS line_count, count(*) OVER (PARTITION BY patient_id) AS runs
FROM ({build_run_numbers_sql(TRAIN_LINES_SQL)}) GROUP BY patient_id, run_no"""

FORWARD_FILL_SQL = f"""
SELECT patient_id, line_no, {render_per_column("last_value({0} IGNORE NULLS) OVER so_far AS {0}", MEASUREMENTS)}
FROM ({TRAIN_LINES_SQL}) {build_windows_sql()}"""

BACKWARD_FILL_SQL = f"""
SELECT patient_id, line_no, {render_per_column("last_value({0} IGNORE NULLS) OVER from_here AS {0}", MEASUREMENTS)}
FROM ({TRAIN_LINES_SQL}) {build_windows_sql()}"""

LAST_TEN_LINES_SQL = f"""
SELECT patient_id, line_no, from_end, {", ".join(CHART_COLUMNS)} FROM ({build_last_ten_lines_sql(TRAIN_LINES_SQL)})"""

COHORT_MEANS_SQL = build_cohort_means_sql(build_patient_fill_sql(ONSET_CUT_SQL))
SAVED_COHORTS_SQL = f"""
SELECT age_group, gender, {render_per_column("IF(isfinite({0}), {0}, NULL) AS {0}", SIGNALS)} FROM saved_cohorts"""

PREPARE_TRAIN_SQL = build_cohort_imputation_sql(
    build_patient_fill_sql(ONSET_CUT_SQL), COHORT_MEANS_SQL
)
PREPARE_TEST_SQL = build_cohort_imputation_sql(
    build_patient_fill_sql(CUT_TEST_LINES_SQL), COHORT_MEANS_SQL
)
FILL_FROM_SAVED_COHORTS_SQL = build_cohort_imputation_sql(
    build_patient_fill_sql(CUT_TEST_LINES_SQL), SAVED_COHORTS_SQL
)


def _build_imputation_sources_sql(
    data_set: str, lines_sql: str, prepared_sql: str
) -> str:
    source_template = """CASE WHEN raw.{0} IS NOT NULL THEN 'observed' WHEN count(raw.{0}) OVER so_far > 0 THEN 'carried_forward'
        WHEN count(raw.{0}) OVER whole > 0 THEN 'carried_back' WHEN prepared.{0} IS NOT NULL THEN 'from_cohort'
        ELSE 'unfilled' END"""
    source_names = (
        "observed",
        "carried_forward",
        "carried_back",
        "from_cohort",
        "unfilled",
    )
    return f"""SELECT '{data_set}' AS data_set, signal_name,
        {render_per_column("count(*) FILTER (sources[place] = '{0}') AS {0}", source_names)}
        FROM (SELECT unnest({list(SIGNALS)}) AS signal_name, unnest(range(1, {len(SIGNALS) + 1})) AS place)
        LEFT JOIN (SELECT [{render_per_column(source_template, SIGNALS)}] AS sources
                   FROM ({lines_sql}) raw JOIN ({prepared_sql}) prepared USING (patient_id, line_no) {build_windows_sql()}) ON true
        GROUP BY signal_name"""


IMPUTATION_SOURCES_SQL = f"""
{_build_imputation_sources_sql("train", ONSET_CUT_SQL, PREPARE_TRAIN_SQL)}
UNION ALL {_build_imputation_sources_sql("test", CUT_TEST_LINES_SQL, PREPARE_TEST_SQL)}"""
