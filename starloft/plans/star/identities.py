"""Customer identity resolution and golden records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lower, trim, when

from starloft.functions.text import phone_digits
from starloft.operators.cleaning import Cleaning, clean_columns
from starloft.operators.graphs import connected_components
from starloft.operators.normalization import Entity, extract_entity
from starloft.operators.skew import lookup_join_all, lookup_join
from starloft.plans.sales import CHANGE_ORDER, read_current_customers
from starloft.plans.staging.feeds import CUSTOMER_CLEANING_RULES, clean_customer_records
from starloft.sources.inputs import read_input
from starloft.sources.scratch import materialize

# Contacts shared by more customers than this are placeholders (e.g. a shop's own number) and aren't used for matching.
MAX_CUSTOMERS_PER_CONTACT = 20

PERSON = Entity("master_id", ("full_name", "email", "phone", "birth_date", "city_id"))


def _normalize_contacts() -> dict[str, Column]:
    """Return expressions that normalize email and phone for matching."""
    return {
        "email": when(col("email").contains("@"), lower(trim("email"))),
        "phone": phone_digits("phone"),
    }


def _build_contact_index(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all distinct customer-contact pairs, and each contact's customer count and lowest customer id."""
    exploded = changes.select(
        "customer_id", explode(array(*_normalize_contacts().values())).alias("contact")
    )
    contacts = materialize(exploded.dropna().distinct())
    contact_stats = contacts.groupBy("contact").agg(
        count("*").alias("holders"), F.min("customer_id").alias("first_holder")
    )
    return contacts, contact_stats


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one master id to all customer ids linked by a shared current or historical email or phone."""
    changes = read_input(spark, data_dir, "customer_changes")
    contacts, contact_stats = _build_contact_index(changes)
    shared_contacts = contact_stats.where(
        col("holders").between(2, MAX_CUSTOMERS_PER_CONTACT)
    )
    # Linking each customer to the contact's lowest customer id gives the same components as linking all pairs.
    edges = lookup_join(
        contacts, shared_contacts, ["contact"], ["contact", "customer_id"]
    )
    components = connected_components(
        edges.selectExpr("customer_id AS a", "first_holder AS b")
    )
    components_with_size = lookup_join(
        components, components.groupBy("component").count(), ["component"], ["node"]
    )
    customers = changes.selectExpr("customer_id AS node").distinct()
    return customers.join(components_with_size, "node", "left").selectExpr(
        "node AS customer_id",
        "coalesce(component, node) AS master_id",
        "coalesce(count, 1) AS member_count",
    )


def golden_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per person from each attribute's latest non-null value across their current ids.

    `disputed` lists the attributes that conflict across those ids, for a data steward to review. Placeholder
    contacts are treated as null, so they never override a real contact.
    """
    rules = CUSTOMER_CLEANING_RULES | {"changed_at": Cleaning(), "city_id": Cleaning()}
    records = clean_columns(read_current_customers(spark, data_dir), rules)
    _, contact_stats = _build_contact_index(clean_customer_records(spark, data_dir))
    placeholders = materialize(
        contact_stats.where(col("holders") > MAX_CUSTOMERS_PER_CONTACT).select(
            "contact"
        )
    )
    lookups = {
        name: placeholders.selectExpr(f"contact AS {name}", f"true AS shared_{name}")
        for name in _normalize_contacts()
    }
    records = lookup_join_all(records, lookups, ["customer_id"], "left")
    records = records.withColumns(
        {name: expr(f"if(shared_{name}, NULL, {name})") for name in lookups}
    )
    resolved_records = records.join(
        resolve_customer_identities(spark, data_dir), "customer_id"
    )
    return extract_entity(resolved_records, PERSON, CHANGE_ORDER)
