"""Customer record linkage: match the records of the same person and build a master record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    bit_xor,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.text import letters_and_digits, match_key
from forecourt.matching import match_weights
from forecourt.matching.match_weights import FIELDS
from forecourt.operators.components import connected_components
from forecourt.operators.dedup import first_per_key
from forecourt.operators.joins import having_key_in, lookup, union_by_name
from forecourt.operators.similarity import (
    expand_to_record_pairs,
    group_by_text,
    edit_distance_join,
)
from forecourt.plans.vehicles import has_valid_vin
from forecourt.plans.views import PLACEHOLDER_BIRTH_DATE
from forecourt.sources.scratch import materialize

_MAX_NAME_EDITS = 2
# Names are hashed into random blocks of about this size to estimate how often non-matches have similar names.
_RANDOM_BLOCK_SIZE = 100
_RANDOM_BLOCK_FIELD = "strangers"


def score_candidate_pairs(
    customers: DataFrame, current_addresses: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return candidate pairs (`id_a`, `id_b`) of cleaned customers with field comparisons and a `match_probability`.

    Two records are candidates if they have similar names and share a birth date, an address or a purchased vehicle.
    `name`, `dob`, `address` and `vehicle` indicate whether the records share a value for that field, and are null if
    either record is missing the field.

    Duplicates (records that are indistinguishable in every comparison) are not expanded into all their pairs. Each is
    paired once with its group's representative and flagged `is_copy`, and only the representative is paired with
    other records. `pairs` is the number of candidate pairs a row represents, so every pair is still counted.
    """
    attributes = _extract_attributes(customers, current_addresses, sales)
    # Fitting the weights only needs the counts, so keep a value only if it is used as a blocking key.
    blocking_value = when((col("field") != "name") & (col("count") > 1), col("value"))
    value_counts = materialize(
        attributes.groupBy("field", "value").count().withColumn("value", blocking_value)
    )
    blocking_keys = value_counts.dropna(subset=["value"])
    names = attributes.filter(col("field") == "name")
    random_block_id = pmod(
        xxhash64("name"), lit(names.count() // _RANDOM_BLOCK_SIZE + 1)
    ).cast("string")
    random_blocks = names.withColumns(
        {"field": lit(_RANDOM_BLOCK_FIELD), "value": random_block_id}
    )
    records = _to_blocking_records(
        union_by_name(
            having_key_in(attributes, blocking_keys, ["field", "value"]), random_blocks
        )
    )
    groups = group_by_text(records)
    name_pairs = materialize(edit_distance_join(groups, _MAX_NAME_EDITS).drop("edits"))

    is_random = col("a.block").startswith(_RANDOM_BLOCK_FIELD)
    candidates = _filter_near_name_matches(records, name_pairs.filter(~is_random))
    candidate_ids = candidates.select(col("customer").alias("id"))
    candidate_attrs = materialize(
        having_key_in(attributes.drop("name"), candidate_ids, ["id"])
    )
    comparisons = _compare_pairs(
        _generate_candidate_pairs(
            candidate_attrs, candidates, groups, name_pairs.filter(~is_random)
        ),
        candidate_attrs,
    )
    similar_name_rate = _estimate_name_u_probability(
        groups.filter(col("block").startswith(_RANDOM_BLOCK_FIELD)),
        name_pairs.filter(is_random),
    )
    weights = match_weights.fit(value_counts, comparisons, similar_name_rate)
    return comparisons.withColumn("match_probability", weights.probability())


def assign_master_records(
    customers: DataFrame, pairs: DataFrame, min_probability: float = 0.9
) -> DataFrame:
    """Assign each cleaned customer a master record by transitively linking likely `score_candidate_pairs` matches.

    `master_id` is the smallest id in the cluster and `records` is the cluster size. The master name and birth date
    are the most frequent values in the cluster, with ties broken by the smallest id.
    """
    edges = (
        pairs.filter(col("match_probability") >= min_probability)
        .select("id_a", "id_b")
        .toDF("a", "b")
    )
    clusters = connected_components(
        customers.select(col("id").alias("node")), edges
    ).toDF("id", "master_id", "records")
    members = materialize(
        clusters.join(
            customers.select("id", "customer_name", _known_birth_date().alias("dob")),
            "id",
        )
    )

    def get_most_frequent(column: str, alias: str) -> DataFrame:
        grouped = members.dropna(subset=[column]).groupBy(
            "master_id", col(column).alias(alias)
        )
        value_counts = grouped.agg(count("*").alias("votes"), F.min("id").alias("id"))
        return first_per_key(value_counts, ["master_id"], [desc("votes"), "id"]).select(
            "master_id", alias
        )

    masters = get_most_frequent("customer_name", "master_name").join(
        get_most_frequent("dob", "master_dob"), "master_id", "full"
    )
    return lookup(
        members.select(col("id").alias("customer_id"), "master_id", "records"),
        masters,
        ["master_id"],
    )


def _known_birth_date() -> Column:
    return when(col("dob") > PLACEHOLDER_BIRTH_DATE, col("dob"))


def _extract_attributes(
    customers: DataFrame, current_addresses: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return the distinct, normalised (`field`, `value`) attributes of each customer `id` with a non-null `name`."""

    def select_attribute(
        df: DataFrame, id_column: str, field: str, value: Column
    ) -> DataFrame:
        return df.select(
            col(id_column).alias("id"), lit(field).alias("field"), value.alias("value")
        )

    without_legal_form = regexp_replace("customer_name", r"(?i)^\s*PT\b", "")
    names = materialize(
        customers.select("id", letters_and_digits(without_legal_form).alias("name"))
    ).dropna()
    address_key = concat(
        letters_and_digits("address"), lit(" "), letters_and_digits("city")
    )
    valid_sales = sales.withColumn("vin_key", match_key("vin")).filter(has_valid_vin())
    attributes = union_by_name(
        select_attribute(names, "id", "name", col("name")),
        select_attribute(customers, "id", "dob", _known_birth_date().cast("string")),
        select_attribute(current_addresses, "customer_id", "address", address_key),
        select_attribute(valid_sales, "customer_id", "vehicle", col("vin_key")),
    )
    return materialize(lookup(attributes.dropna().distinct(), names, ["id"], "inner"))


def _to_blocking_records(attributes: DataFrame) -> DataFrame:
    """Convert attributes to similarity join records, with the attribute as `block` and the customer name as `text`."""
    records = attributes.select(
        col("id").alias("customer"),
        concat_ws(" ", "field", "value").alias("block"),
        col("name").alias("text"),
    )
    return materialize(records.withColumn("id", monotonically_increasing_id()))


def _filter_near_name_matches(records: DataFrame, name_pairs: DataFrame) -> DataFrame:
    """Keep the records that share a non-random block with another record that has a similar name."""
    matched_keys = (
        name_pairs.select(explode(array("a", "b")).alias("side"))
        .select("side.block", "side.text")
        .distinct()
    )
    non_random_records = records.filter(~col("block").startswith(_RANDOM_BLOCK_FIELD))
    return materialize(
        having_key_in(non_random_records.drop("id"), matched_keys, ["block", "text"])
    )


def _estimate_name_u_probability(groups: DataFrame, name_pairs: DataFrame) -> float:
    """Estimate from the random blocks the probability that two differently named records have similar names."""
    size = col("size").cast("double")
    compared_counts = groups.groupBy("block").agg(
        ((F.sum(size) ** 2 - F.sum(size**2)) / 2).alias("tried")
    )
    similar_counts = name_pairs.filter(col("a.text") != col("b.text")).select(
        (col("a.size") * col("b.size")).alias("found")
    )
    totals = (
        union_by_name(compared_counts, similar_counts)
        .select(F.sum("found"), F.sum("tried"))
        .first()
    )
    return ((totals[0] or 0) + 1) / ((totals[1] or 0) + 2)


def _generate_candidate_pairs(
    attributes: DataFrame,
    candidates: DataFrame,
    groups: DataFrame,
    name_pairs: DataFrame,
) -> DataFrame:
    """Generate the pairs to compare, with an `is_copy` flag and the number of `pairs` each row represents.

    Records are duplicates if they have the same name, populated fields and blocking keys, counting only keys shared
    with a similarly named record. Other keys cannot match any candidate, so their values are ignored.
    """
    block_checksums = candidates.groupBy("customer", "text").agg(
        count("*"), bit_xor(xxhash64("block"))
    )
    populated_fields = attributes.groupBy(col("id").alias("customer")).agg(
        sort_array(collect_set("field"))
    )
    profiles = block_checksums.join(populated_fields, "customer").toDF(
        "customer", "name", "traits", "checksum", "fields"
    )
    dedup_keys = profiles.columns[1:]
    duplicate_groups = profiles.groupBy(dedup_keys).agg(
        F.min("customer").alias("first"), count("*").alias("copies")
    )
    members = materialize(
        lookup(profiles, duplicate_groups, dedup_keys).select(
            "customer", "first", "copies"
        )
    )

    representatives = members.filter(col("customer") == col("first"))
    representative_records = lookup(candidates, representatives, ["customer"], "inner")
    representative_records = representative_records.select(
        struct("customer", "copies").alias("id"), "block", "text"
    )
    representative_pairs = expand_to_record_pairs(
        representative_records, groups, name_pairs
    ).select(
        col("id_a.customer").alias("id_a"),
        col("id_b.customer").alias("id_b"),
        lit(False).alias("is_copy"),
        (col("id_a.copies").cast("double") * col("id_b.copies")).alias("pairs"),
    )
    duplicates = members.filter(col("customer") != col("first"))
    return representative_pairs.distinct().union(
        duplicates.select("first", "customer", lit(True), col("copies") / 2)
    )


def _compare_pairs(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compare each pair by field, joining from the record with fewer attributes to avoid fan-out on fleet customers."""
    profiles = attributes.groupBy("id").agg(count("*"), collect_set("field"))
    for side in "ab":
        pairs = lookup(
            pairs,
            profiles.toDF(f"id_{side}", f"facts_{side}", f"fields_{side}"),
            [f"id_{side}"],
        )
    a_is_smaller = col("facts_a") <= col("facts_b")
    oriented_pairs = pairs.select(
        "id_a",
        "id_b",
        "is_copy",
        "pairs",
        sort_array(array_intersect("fields_a", "fields_b")).alias("comparable"),
        when(a_is_smaller, col("id_a")).otherwise(col("id_b")).alias("fewer"),
        when(a_is_smaller, col("id_b")).otherwise(col("id_a")).alias("id"),
    )
    probe_values = lookup(
        oriented_pairs,
        attributes.select(col("id").alias("fewer"), "field", "value"),
        ["fewer"],
        "inner",
    )
    outcomes = [
        when(array_contains("comparable", field), F.max(col("field") == field)).alias(
            field
        )
        for field in FIELDS
    ]
    matched_values = having_key_in(probe_values, attributes, ["id", "field", "value"])
    comparisons = matched_values.groupBy(
        "id_a", "id_b", "is_copy", "pairs", "comparable"
    ).agg(*outcomes)
    return materialize(comparisons.drop("comparable"))
