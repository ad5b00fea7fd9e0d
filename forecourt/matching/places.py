"""Standardise city and province names based on the frequency of each spelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    desc,
    length,
    levenshtein,
    lit,
    struct,
    when,
)

from forecourt.functions.text import letters_and_digits
from forecourt.operators.dedup import first_per_key
from forecourt.operators.joins import lookup, union_by_name
from forecourt.operators.similarity import edit_distance_join
from forecourt.sources.scratch import materialize

_MAX_EDITS = 2
# Allow one edit per this many characters of a name.
_LETTERS_PER_EDIT = 4


def build_standard_names(
    address_history: DataFrame,
    current_addresses: DataFrame,
    min_frequency_ratio: int = 3,
) -> DataFrame:
    """Map each `spelling` of a city or province (`field`) to its `standard` form and its count of address `records`.

    Spellings that differ only in case, accents, spacing or punctuation are treated as one name and take its most
    frequent spelling. A name is corrected to the closest name that is at least `min_frequency_ratio` times as frequent
    and is not itself a misspelling; cities must also have a matching most frequent province. `correction` is one of
    none, format or typo.
    """
    columns = ["id", "city", "province"]
    counts_by_region = materialize(
        union_by_name(
            address_history.select(columns), current_addresses.select(columns)
        )
        .groupBy("city", "province")
        .agg(count_distinct("id").alias("records"))
        .withColumn("region", letters_and_digits("province"))
        .unpivot(["region", "records"], ["city", "province"], "field", "spelling")
        .groupBy(
            "field", "spelling", "region", letters_and_digits("spelling").alias("name")
        )
        .agg(F.sum("records").alias("records"))
    ).dropna(subset=["name"])
    names = materialize(
        counts_by_region.groupBy(col("field").alias("block"), col("name").alias("text"))
        .agg(
            F.sum("records").alias("size"),
            F.max(struct("records", "spelling"))["spelling"].alias("usual"),
            F.max(when(col("region").isNotNull(), struct("records", "region")))[
                "region"
            ].alias("region"),
        )
        .withColumn("group", concat_ws(" ", "block", "text"))
    )
    standard_forms = names.join(
        _find_misspellings(names, min_frequency_ratio), "group", "left"
    ).select(
        col("block").alias("field"), col("text").alias("name"), "usual", "intended"
    )
    correction = (
        when(col("intended").isNotNull(), "typo")
        .when(col("usual") != col("spelling"), "format")
        .otherwise("none")
    )
    spelling_counts = counts_by_region.groupBy("field", "name", "spelling").agg(
        F.sum("records").alias("records")
    )
    return (
        lookup(spelling_counts, standard_forms, ["field", "name"])
        .withColumns(
            {"standard": coalesce("intended", "usual"), "correction": correction}
        )
        .select("field", "spelling", "standard", "correction", "records")
    )


def standardize(addresses: DataFrame, standard_names: DataFrame) -> DataFrame:
    """Apply the `build_standard_names` mapping to city and province, leaving unmapped spellings unchanged."""
    for field in ("city", "province"):
        mapping = standard_names.filter(col("field") == field).select(
            col("spelling").alias(field), "standard"
        )
        addresses = (
            lookup(addresses, mapping, [field])
            .withColumn(field, coalesce("standard", field))
            .drop("standard")
        )
    return addresses


def _find_misspellings(names: DataFrame, min_frequency_ratio: int) -> DataFrame:
    """Return the `group` of each misspelt name with its `intended` spelling."""
    a_is_rarer = col("a.size") < col("b.size")
    name_pairs = edit_distance_join(names, _MAX_EDITS).select(
        when(a_is_rarer, col("a")).otherwise(col("b")).alias("rare"),
        when(a_is_rarer, col("b")).otherwise(col("a")).alias("common"),
        "edits",
    )
    in_other_province = levenshtein("rare.region", "common.region") > _MAX_EDITS
    candidates = materialize(
        name_pairs.filter(
            col("edits").between(1, length("common.text") / _LETTERS_PER_EDIT)
        )
        .filter(col("common.size") >= col("rare.size") * min_frequency_ratio)
        .filter(~coalesce(in_other_province, lit(False)))
        .select(
            "rare.group",
            col("common.group").alias("target"),
            "common.usual",
            "common.size",
            "edits",
        )
    )
    valid_candidates = candidates.join(
        candidates.select(col("group").alias("target")), "target", "left_anti"
    )
    best_matches = first_per_key(
        valid_candidates, ["group"], ["edits", desc("size"), "usual"]
    )
    return best_matches.select("group", col("usual").alias("intended"))
