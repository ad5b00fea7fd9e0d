"""Test that record linkage and place name standardization resolve errors injected into synthetic records."""

import random
import unicodedata
from collections import Counter
from datetime import date, datetime, timedelta
from functools import cache
from itertools import combinations, product
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import expr
from forecourt.matching.linkage import score_candidate_pairs
from forecourt.ready_made import QUERIES
from tests.support import (
    assert_same_rows,
    settings,
    count_shuffled_rows,
    fetch_sql_rows,
    write_tables,
)

CREATED_AT = datetime(2025, 1, 1)


def random_word(rng):
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(6, 9))).title()


def add_typo(rng, text):
    index = rng.randrange(1, len(text))
    return (
        text[:index]
        + rng.choice(["", "q" + text[index], "xq"[text[index] == "x"]])
        + text[index + 1 :]
    )


def pairs_in_same_group(group_by_id):
    return {
        (id_a, id_b)
        for id_a, id_b in combinations(sorted(group_by_id), 2)
        if group_by_id[id_a] == group_by_id[id_b]
    }


def test_linkage_matches_duplicate_customers_but_not_namesakes_or_relatives(
    spark, tmp_path
):
    rng = random.Random(0)
    customers = []
    addresses = []
    sales = []
    entity_by_customer = {}

    def random_dob():
        return str(date(1960, 1, 1) + timedelta(rng.randrange(12_000)))

    def add_customer(entity_id, name, dob, address, vin):
        customer_id = len(customers)
        entity_by_customer[customer_id] = entity_id
        customers.append((customer_id, name, dob, CREATED_AT))
        addresses.append(
            (customer_id, customer_id, address, "Town", "Land", CREATED_AT, CREATED_AT)
        )
        sales.append((vin, customer_id, "ARENA", CREATED_AT.date(), "1", CREATED_AT))

    for entity_id in range(1200):
        name, dob, address, vin = (
            f"{random_word(rng)} {random_word(rng)}",
            random_dob(),
            random_word(rng),
            f"V{entity_id}",
        )
        add_customer(entity_id, name, dob, address, vin)
        match entity_id % 20:
            case 0 | 1:
                add_customer(
                    entity_id,
                    name.upper(),
                    dob.replace("-", "/"),
                    rng.choice([address, random_word(rng)]),
                    "0",
                )
            case 2:
                add_customer(
                    entity_id,
                    add_typo(rng, name),
                    dob,
                    rng.choice([address, None]),
                    "0",
                )
            case 3:
                add_customer(
                    entity_id,
                    add_typo(rng, name),
                    "1900-01-01",
                    address.upper(),
                    f"W{entity_id}",
                )
            case 4:
                add_customer(entity_id, name, None, random_word(rng), vin)
            case 5:
                add_customer(
                    f"namesake of {entity_id}",
                    name,
                    random_dob(),
                    random_word(rng),
                    "0",
                )
            case 6:
                add_customer(
                    f"twin of {entity_id}",
                    f"{random_word(rng)} {name.split()[1]}",
                    dob,
                    address,
                    vin,
                )

    data_dir = write_tables(
        tmp_path,
        customers_raw=customers[:-100],
        customers_load=[(row[0], *row) for row in customers[-150:]],
        customer_addresses=addresses,
        sales_raw=sales,
    )
    linked = {
        row.customer_id: row
        for row in QUERIES["customer_record_linkage"](spark, data_dir).collect()
    }
    predicted_pairs = pairs_in_same_group(
        {customer_id: row.master_id for customer_id, row in linked.items()}
    )
    true_pairs = pairs_in_same_group(entity_by_customer)
    assert len(predicted_pairs & true_pairs) >= 0.98 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.99 * len(predicted_pairs)
    for id_a, id_b in predicted_pairs & true_pairs:
        assert (linked[id_b].master_name, str(linked[id_b].master_dob)) == customers[
            id_a
        ][1:3]


@pytest.fixture(scope="module")
def small_town():
    """Return (name, dob, address, vin, entity_id) records. Names and birth dates have low cardinality, so
    many distinct people share both."""
    rng = random.Random(1)
    names = [f"{random_word(rng)} {random_word(rng)}" for _ in range(30)]
    records = []
    for entity_id in range(900):
        name = rng.choice(names)
        dob = f"1980-{rng.randint(1, 6)}-{rng.randint(1, 20)}"
        address = random_word(rng)
        records.append((name, dob, address, f"V{entity_id}", entity_id))
        for _ in range((0, 0, 0, 1, 3)[entity_id % 5]):
            duplicate_name = rng.choice([name, name, add_typo(rng, name)])
            duplicate_dob = rng.choice([dob] * 5 + [None])
            vin = rng.choice([f"V{entity_id}", "0"])
            records.append((duplicate_name, duplicate_dob, address, vin, entity_id))
    return records


def write_customer_tables(directory, records):
    indexed_records = list(enumerate(records))
    return write_tables(
        directory,
        customers_raw=[
            (customer_id, *record[:2], CREATED_AT)
            for customer_id, record in indexed_records
        ],
        customer_addresses=[
            (
                customer_id,
                customer_id,
                record[2],
                "Town",
                "Land",
                CREATED_AT,
                CREATED_AT,
            )
            for customer_id, record in indexed_records
        ],
        sales_raw=[
            (record[3], customer_id, "ARENA", CREATED_AT.date(), "1", CREATED_AT)
            for customer_id, record in indexed_records
        ],
    )


def test_non_matching_candidates_stay_unlinked_regardless_of_id_order(
    spark, tmp_path_factory, small_town
):
    identities = {
        (entity_id, name, dob) for name, dob, *_, entity_id in small_town if dob
    }
    assert len(identities) - len({identity[1:] for identity in identities}) > 50
    for records in (small_town, random.Random(2).sample(small_town, len(small_town))):
        data_dir = write_customer_tables(tmp_path_factory.mktemp("town"), records)
        linked = QUERIES["customer_record_linkage"](spark, data_dir).collect()
        true_pairs = pairs_in_same_group(
            {customer_id: record[-1] for customer_id, record in enumerate(records)}
        )
        assert (
            pairs_in_same_group({row.customer_id: row.master_id for row in linked})
            == true_pairs
        )


def test_attributes_of_records_without_candidates_are_not_shuffled_for_comparison(
    spark, tmp_path
):
    rng = random.Random(3)
    names = [f"{random_word(rng)} {random_word(rng)}" for _ in range(1000)]
    records = [
        (name, str(date(1960, 1, 1) + timedelta(index)), random_word(rng), f"V{index}")
        for index, name in enumerate(names)
    ]
    data_dir = write_customer_tables(tmp_path, [*records, records[0]])

    def check_match_evidence():
        assert_same_rows(
            QUERIES["customer_match_evidence"](spark, data_dir).select("id_a", "id_b"),
            [(0, 1000)],
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert 0 < count_shuffled_rows(spark, check_match_evidence) < 32 * len(records)


def test_match_evidence_covers_every_candidate_pair(spark, tmp_path, small_town):
    @cache
    def edit_distance(left, right):
        if not (left and right):
            return len(left + right)
        substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
        return min(
            edit_distance(left[1:], right) + 1,
            edit_distance(left, right[1:]) + 1,
            substitution_cost,
        )

    def is_candidate(left, right):
        shares_attribute = any(
            a == b and a not in (None, "0") for a, b in zip(left[1:4], right[1:4])
        )
        return (
            shares_attribute
            and edit_distance(
                *(record[0].upper().replace(" ", "") for record in (left, right))
            )
            <= 2
        )

    evidence = QUERIES["customer_match_evidence"](
        spark, write_customer_tables(tmp_path, small_town)
    ).collect()
    duplicate_groups = {
        customer_id: [customer_id] for customer_id in range(len(small_town))
    }
    for row in filter(lambda row: row.is_copy, evidence):
        duplicate_groups[row.id_a].append(row.id_b)
    actual_pairs = [
        pair
        for members in duplicate_groups.values()
        for pair in combinations(members, 2)
    ]
    actual_pairs += [
        pair
        for row in evidence
        if not row.is_copy
        for pair in product(duplicate_groups[row.id_a], duplicate_groups[row.id_b])
    ]
    expected_pairs = [
        (id_a, id_b)
        for (id_a, left), (id_b, right) in combinations(enumerate(small_town), 2)
        if is_candidate(left, right)
    ]
    assert Counter(tuple(sorted(pair)) for pair in actual_pairs) == Counter(
        expected_pairs
    )
    assert len(evidence) < sum(row.pairs for row in evidence) == len(expected_pairs)


def test_every_existing_or_staged_customer_has_one_master_record(spark, data_dir):
    linked_df = QUERIES["customer_record_linkage"](spark, data_dir)
    expected_ids = fetch_sql_rows(
        data_dir, "SELECT id FROM insert_if_absent", "insert_if_absent"
    )
    assert_same_rows(linked_df.select("customer_id"), expected_ids)
    is_consistent = expr("master_id = min(customer_id) AND records = count(*)").alias(
        "is_consistent"
    )
    entities_df = linked_df.groupBy(
        "master_id", "records", "master_name", "master_dob"
    ).agg(is_consistent)
    assert entities_df.filter("NOT is_consistent").isEmpty()


class TestPlaces:
    @pytest.fixture
    def places(self):
        """Return the raw and expected (city, province) for each record."""
        rng = random.Random(0)
        provinces = [random_word(rng) for _ in range(5)]
        towns = [(random_word(rng), rng.choice(provinces)) for _ in range(40)]
        places = [(town, town) for town in towns for _ in range(rng.randint(6, 40))]
        for city, province in towns:
            misspellings = [
                (add_typo(rng, city), province),
                (city, add_typo(rng, province)),
            ]
            places += [
                (spelling, (city, province))
                for spelling in (*misspellings, (city.upper() + ".", province))
            ]
        for town, record_count in [
            (("Marawi", provinces[0]), 30),
            (("Marawa", provinces[0]), 20),
            (("Maraki", provinces[1]), 1),
            (("Oba", provinces[0]), 30),
            (("Obi", provinces[0]), 1),
            (("", None), 3),
        ]:
            places += [(town, town)] * record_count
        return places

    def test_corrects_typos_and_preserves_similar_valid_names(
        self, spark, tmp_path, places
    ):
        rows = [
            (index, index, "Elm 1", *raw_place, CREATED_AT, CREATED_AT)
            for index, (raw_place, _) in enumerate(places)
        ]
        standardized_df = QUERIES["standardized_addresses"](
            spark, write_tables(tmp_path, customer_addresses=rows)
        )
        expected = [
            (index, *expected_place) for index, (_, expected_place) in enumerate(places)
        ]
        assert_same_rows(standardized_df.select("id", "city", "province"), expected)

    def test_standardization_covers_every_spelling_and_is_idempotent(
        self, spark, data_dir
    ):
        mappings = QUERIES["city_name_standardization"](spark, data_dir).collect()
        spellings = fetch_sql_rows(
            data_dir,
            r"""SELECT DISTINCT field, spelling
                FROM (FROM customer_addresses UNION BY NAME FROM customer_addresses_raw)
                UNPIVOT (spelling FOR field IN (city, province)) WHERE regexp_matches(spelling, '[\pL\pN]')""",
        )
        assert_same_rows([row[:2] for row in mappings], spellings)
        canonical_names = {(row.field, row.spelling): row.standard for row in mappings}
        assert all(
            canonical_names[row.field, row.standard] == row.standard for row in mappings
        )
