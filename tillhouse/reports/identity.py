"""Identity resolution: find loyalty accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    sequence,
    when,
    xxhash64,
)

from tillhouse.functions.measures import row_count
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.cleansing import drop_null_keys
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.scratch import materialize

_MIN_PHONE_DIGITS = 7


def link_duplicate_customers(
    accounts: DataFrame, max_accounts_per_contact: int = 20
) -> DataFrame:
    """Link accounts that share an email or phone, directly or transitively, under their smallest customer id.

    A contact shared by more than ``max_accounts_per_contact`` accounts is treated as a placeholder and ignored.
    """
    digits = regexp_replace("phone", "[^0-9]", "")
    email = when(col("email").contains("@"), col("email"))
    phone = when(length(digits) >= _MIN_PHONE_DIGITS, digits)
    match_keys = materialize(
        accounts.select(
            "customer_id", array_compact(array(email, phone)).alias("contacts")
        )
    )

    contacts = match_keys.select("customer_id", explode("contacts").alias("contact"))
    shared = (
        contacts.groupBy("contact")
        .agg(row_count().alias("holders"), F.min("customer_id").alias("first_holder"))
        .filter(col("holders").between(2, max_accounts_per_contact))
    )
    components = connected_components(
        lookup_join(contacts, shared, ["contact"], "inner").select(
            "customer_id", "first_holder"
        )
    )

    account_roots = match_keys.join(
        components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    )
    identities = account_roots.select(
        "customer_id", coalesce("root", "customer_id").alias("identity_id")
    )
    component_sizes = components.groupBy(col("root").alias("identity_id")).agg(
        (row_count() + 1).alias("accounts")
    )
    return lookup_join(identities, component_sizes, ["identity_id"]).fillna(
        1, "accounts"
    )


def match_customers_fuzzy(accounts: DataFrame, part_size: int = 256) -> DataFrame:
    """Return account pairs with the same birth date and country whose names are within an edit distance of two.

    Accounts that share a name are salted into buckets of about ``part_size``, so no single task pairs a whole group.
    """
    block_key = ["date_of_birth", "country_code"]
    is_complete = (
        is_non_empty("first_name")
        & is_non_empty("last_name")
        & is_non_empty("country_code")
    )
    name = lower(concat_ws(" ", "first_name", "last_name")).alias("name")
    customers = materialize(
        drop_null_keys(accounts, "date_of_birth")
        .filter(is_complete)
        .select("customer_id", *block_key, name)
    )

    n_buckets = ceil(col("count") / part_size)
    name_counts = materialize(
        customers.groupBy(*block_key, "name").count().withColumn("parts", n_buckets)
    )
    exact_matches = name_counts.filter(col("count") > 1).select(
        *block_key, "name", "name", lit(0)
    )
    name_pairs = find_similar_pairs(customers, block_key, "name").union(exact_matches)
    for side in "ab":
        join_key = [*block_key, f"text_{side}"]
        joined = name_pairs.join(
            name_counts.drop("count").toDF(*join_key, "parts"), join_key
        )
        name_pairs = joined.withColumn(
            f"part_{side}", explode(sequence(lit(0), col("parts") - 1))
        ).drop("parts")

    salted = customers.join(name_counts, [*block_key, "name"]).select(
        *block_key, "name", "customer_id", pmod(xxhash64("customer_id"), col("parts"))
    )
    left = name_pairs.join(
        salted.toDF(*block_key, "text_a", "a", "part_a"),
        [*block_key, "text_a", "part_a"],
    )
    account_pairs = left.join(
        salted.toDF(*block_key, "text_b", "b", "part_b"),
        [*block_key, "text_b", "part_b"],
    )
    return account_pairs.filter((col("distance") > 0) | (col("a") < col("b"))).select(
        least("a", "b").alias("customer_a"),
        greatest("a", "b").alias("customer_b"),
        col("distance").alias("name_distance"),
    )
