"""Rule-based entity resolution for student accounts."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.convert import to_date
from rollbook.functions.text import fold_or_null
from rollbook.operators.components import connected_components
from rollbook.operators.groups import join_null_safe, with_group_totals
from rollbook.operators.similarity import edit_distance_join
from rollbook.operators.skew import find_hot_keys, join_many_to_many, salted_join
from rollbook.runtime import checkpoint, materialize
from rollbook.sources.store import Store, create_scratch_store
from rollbook.students import cleaning, extracts
from rollbook.students.changes import drop_null_uuids

# Two accounts belong to the same person if they match on any two of these fields.
IDENTITY_FIELDS = ("name", "dob", "email_address")

MERGED_FIELDS = ("name", "dob", "sex", "email_address", "mailing_address")
MAX_NAME_EDITS = 2


def find_linked_accounts(accounts: DataFrame) -> DataFrame:
    """Return (uuid, cluster_id, cluster_size) for accounts linked to another account.

    Accounts that share a match key (a pair of field values) are linked to the group's minimum uuid
    rather than pairwise, so a key shared by n accounts produces n edges. `accounts` is read twice.
    """
    stack_args = ", ".join(
        f"{pair_id}, {first}, {second}"
        for pair_id, (first, second) in enumerate(combinations(IDENTITY_FIELDS, 2))
    )
    key_columns = ["kind", "one", "other"]
    match_keys = (
        accounts.withColumns({name: fold_or_null(name) for name in IDENTITY_FIELDS})
        .selectExpr("uuid", f"stack(3, {stack_args}) AS ({', '.join(key_columns)})")
        .dropna()
    )
    shared_keys = (
        match_keys.groupBy(key_columns)
        .agg(F.min("uuid").alias("hub"), F.max("uuid").alias("last"))
        .filter("hub < last")
    )
    edges = match_keys.join(materialize(shared_keys), key_columns).selectExpr(
        "hub AS a", "uuid AS b"
    )
    return with_group_totals(
        connected_components(edges).withColumnRenamed("node", "uuid"),
        ["component"],
        cluster_id=F.min("uuid"),
        cluster_size=F.count("*"),
    ).drop("component")


def _fill_singleton_clusters(joined: DataFrame) -> DataFrame:
    """Assign each unlinked account to its own cluster of size 1."""
    with_id = joined.withColumn("cluster_id", F.coalesce("cluster_id", "uuid"))
    return with_id.fillna(1, ["cluster_size"])


def _assign_clusters(accounts: DataFrame, linked: DataFrame) -> DataFrame:
    return _fill_singleton_clusters(
        accounts.select("uuid").distinct().join(linked, "uuid", "left")
    )


def _read_accounts(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...]
) -> DataFrame:
    raw = drop_null_uuids(extracts.current(spark, data_dir).students())
    return checkpoint(cleaning.parse(raw).select("uuid", *fields))


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that belong to the same person, including transitive matches."""
    accounts = _read_accounts(spark, data_dir, IDENTITY_FIELDS)
    return _assign_clusters(accounts, find_linked_accounts(accounts))


def merge_duplicate_accounts(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Write one record per person, filling nulls in the newest account from older accounts.

    The `account_clusters` table maps each uuid to its merged record.
    """
    target = target or create_scratch_store(spark)
    accounts = _read_accounts(spark, data_dir, MERGED_FIELDS)
    linked = materialize(find_linked_accounts(accounts))
    joined = salted_join(
        accounts, linked, "uuid", find_hot_keys(accounts, "uuid"), "left"
    )

    # Bitwise NOT reverses the uuid sort order and, unlike negation, cannot overflow.
    latest_values = (
        F.expr(f"min(struct(~uuid, {name})) FILTER (WHERE {name} IS NOT NULL)")[
            name
        ].alias(name)
        for name in MERGED_FIELDS
    )
    count_exprs = F.max("cluster_size").alias("account_count"), F.count("*").alias(
        "row_count"
    )
    merged = (
        _fill_singleton_clusters(joined)
        .groupBy("cluster_id")
        .agg(*count_exprs, *latest_values)
    )
    clusters = _assign_clusters(accounts, linked).select("uuid", "cluster_id")
    target.overwrite_all({"merged_students": merged, "account_clusters": clusters})
    return target.read("merged_students", merged.schema)


def find_name_matches(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Return (legacy_uuid, uuid, distance) for every fuzzy name match.

    A match requires the same birth date and an edit distance of at most two. Names are compared
    once per birth date, regardless of how many accounts share them.
    """

    def prepare_match_keys(raw: DataFrame) -> DataFrame:
        normalized = raw.select(
            "uuid", to_date("dob").alias("dob"), fold_or_null("name").alias("name")
        )
        return checkpoint(normalized.distinct()).dropna()

    legacy_keys = prepare_match_keys(legacy)
    current_keys = prepare_match_keys(current)
    name_pairs = edit_distance_join(
        legacy_keys, current_keys, "dob", "name", MAX_NAME_EDITS
    )
    with_legacy_uuid = join_null_safe(
        legacy_keys.toDF("legacy_uuid", "dob", "left_text"),
        name_pairs,
        ["dob", "left_text"],
    )
    account_pairs = join_many_to_many(
        materialize(with_legacy_uuid),
        current_keys.toDF("uuid", "dob", "right_text"),
        ["dob", "right_text"],
    )
    return account_pairs.groupBy("legacy_uuid", "uuid").agg(
        F.min("distance").alias("distance")
    )


def legacy_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match legacy students to current students by exact birth date and similar name."""
    return find_name_matches(
        extracts.legacy(spark, data_dir).students(),
        extracts.current(spark, data_dir).students(),
    )
