"""User-export jobs over ``user_lines``: field projection, distinct ids and
state tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.aggregates import count_by_category, observe_categories
from batchlens.operators.distinct import distinct_keys
from batchlens.operators.ingest import project_field, project_user_fields
from batchlens.plans import sql
from batchlens.session import materialize, read_table
from batchlens.sources.lines import read_lines
from batchlens.sources.sinks import write_kv_text

TABLE = "user_lines"

def user_ids_of(lines: DataFrame) -> DataFrame:
    """Each distinct user id (text before the first tab) once."""
    return distinct_keys(project_user_fields(lines.select("line")), "user_id")

def field_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, user_id, state) for every line; none is dropped."""
    lines = read_table(spark, tables_dir, TABLE).select("line_id", "line")
    return project_user_fields(lines).select("line_id", "user_id", "state")

def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct user id."""
    return user_ids_of(read_table(spark, tables_dir, TABLE))

def users_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per state category: AL, AK, Unknown, Null or Empty."""
    lines = read_table(spark, tables_dir, TABLE).select("line")
    return count_by_category(project_user_fields(lines), "state")

def user_ids_with_state_tallies(lines: DataFrame) -> tuple[DataFrame, Observation]:
    """Distinct user ids, plus the state tallies of the same scan as job
    metrics (group ``State``), readable once an action has run."""
    observed, obs = observe_categories(project_user_fields(lines.select("line")), "state", name="State")
    return distinct_keys(observed, "user_id"), obs

def distinct_users_with_state_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user ids; the state tallies ride along as metrics."""
    users, _ = user_ids_with_state_tallies(read_table(spark, tables_dir, TABLE))
    return users

def user_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per user: (user_id, records, state, states, plan).

    Exports contradict each other, so the state and the plan are each the one
    that most lines of the user name, the smallest if several are named
    equally often. ``states`` above 1 shows a contradiction. The directory is
    stored in order of user ids, so that a look-up reads few row groups."""
    lines = project_field(project_user_fields(read_table(spark, tables_dir, TABLE).select("line")), "line", 2, "plan")
    named = lines.where(F.col("user_id") != "").groupBy("user_id", "state", "plan").agg(F.count("*").alias("n"))
    values = F.array(*[F.struct(F.lit(c).alias("field"), F.nullif(F.col(c), F.lit("")).alias("value"))
                       for c in ("state", "plan")])
    votes = named.select("user_id", "n", F.inline(values)).groupBy("user_id", "field", "value").agg(F.sum("n").alias("n"))

    def winner(field: str):
        named_value = (F.col("field") == field) & F.col("value").isNotNull()
        return F.min(F.when(named_value, F.struct((-F.col("n")).alias("less"), "value")))["value"].alias(field)

    is_state = F.col("field") == "state"
    users = votes.groupBy("user_id").agg(
        F.sum(F.when(is_state, F.col("n"))).alias("records"), winner("state"),
        F.count_if(is_state & F.col("value").isNotNull()).alias("states"), winner("plan"))
    return materialize(users.repartitionByRange("user_id").sortWithinPartitions("user_id"), "user-directory")

def run_users_by_state(spark: SparkSession, input_path: str) -> dict[str, int]:
    """Tally the user files below ``input_path`` as named job metrics of
    group ``State`` and print them after the job succeeds. Nothing is
    written: the scan runs into Spark's ``noop`` sink."""
    lines = read_lines(spark, input_path)
    observed, obs = observe_categories(project_user_fields(lines), "state", name="State")
    observed.write.format("noop").mode("overwrite").save()
    tallies = {k: int(v) for k, v in obs.get.items()}
    for name, value in tallies.items():
        print(f"State\t{name}={value}")
    return tallies

def run_distinct_users(spark: SparkSession, input_path: str, output_path: str,
                       mode: str = "errorifexists") -> dict[str, int]:
    """Write one user id per line, sorted, and return the state tallies
    observed by the same scan. Pass ``mode="overwrite"`` to replace an existing output folder."""
    users, obs = user_ids_with_state_tallies(read_lines(spark, input_path))
    write_kv_text(users, output_path, ["user_id"], order_by=["user_id"], mode=mode)
    return {k: int(v) for k, v in obs.get.items()}


# Expected results restated as DuckDB SQL over the raw tables; the tests
# compare each query above with its statement.
_FIELDS = (
    f"SELECT line_id, source_file, split_part(line, chr(9), 1) AS user_id, "
    f"{sql.fields('line', chr(9))}[2] AS state FROM user_lines"
)
FIELD_PROJECTION_SQL = f"SELECT line_id, user_id, state FROM ({_FIELDS})"
DISTINCT_USERS_SQL = f"SELECT DISTINCT user_id FROM ({_FIELDS})"
DISTINCT_USERS_WITH_STATE_TALLIES_SQL = DISTINCT_USERS_SQL
USERS_BY_STATE_SQL = (
    f"SELECT category, CAST(count(*) AS BIGINT) AS count FROM (SELECT CASE "
    f"WHEN state IS NULL OR state = '' THEN 'Null or Empty' WHEN state IN ('AL', 'AK') THEN state "
    f"ELSE 'Unknown' END AS category FROM ({_FIELDS})) GROUP BY category"
)
_NAMED = (
    f"SELECT f[1] AS user_id, nullif(f[2], '') AS state, nullif(f[3], '') AS plan "
    f"FROM (SELECT {sql.fields('line', chr(9))} AS f FROM user_lines) WHERE f[1] <> ''"
)
USER_DIRECTORY_SQL = (
    f"WITH named AS ({_NAMED}), "
    f"s AS (SELECT user_id, arg_min(state, (-n, state)) AS state, count(*) AS states FROM "
    f"(SELECT user_id, state, count(*) AS n FROM named WHERE state IS NOT NULL GROUP BY 1, 2) GROUP BY 1), "
    f"p AS (SELECT user_id, arg_min(plan, (-n, plan)) AS plan FROM "
    f"(SELECT user_id, plan, count(*) AS n FROM named WHERE plan IS NOT NULL GROUP BY 1, 2) GROUP BY 1) "
    f"SELECT user_id, records, state, coalesce(states, 0) AS states, plan FROM "
    f"(SELECT user_id, count(*) AS records FROM named GROUP BY 1) LEFT JOIN s USING (user_id) LEFT JOIN p USING (user_id)"
)
