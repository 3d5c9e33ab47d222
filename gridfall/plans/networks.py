"""Player graph analysis: connected components, community detection and account linking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.documents import extract_string
from gridfall.functions.values import normalize_contact
from gridfall.operators.communities import find_communities
from gridfall.operators.facts import pairings
from gridfall.operators.graph import connected_components, label_components
from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_table
from gridfall.plans.reporting import read_profiles
from gridfall.registry import job
from gridfall.sources.tables import read_table

# The profile keys whose values identify a person.
IDENTIFYING_KEYS = ("email", "cell")


def link_accounts(profiles: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by shared email addresses or cell numbers.

    Accounts sharing a contact get an edge only to the one with the lowest ID, not to each other.
    """
    contact_values = F.array(
        *(normalize_contact(extract_string("details", key)) for key in IDENTIFYING_KEYS)
    )
    contacts = save_table(
        profiles.where(F.isnotnull("player_id"))
        .select(
            F.col("player_id").alias("source"),
            F.posexplode(contact_values).alias("kind", "contact"),
        )
        .distinct(),
        "contacts",
    )
    non_null_contacts = contacts.where(F.isnotnull("contact"))
    shared_contacts = (
        non_null_contacts.groupBy("kind", "contact")
        .agg(F.min("source").alias("target"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    edges = lookup_join(non_null_contacts, shared_contacts, ["kind", "contact"]).where(
        F.col("source") != F.col("target")
    )
    accounts = contacts.select(F.col("source").alias("node")).distinct()
    components = accounts.join(connected_components(edges), "node", "left")
    labeled = label_components(
        components.withColumn("group", F.coalesce("group", "node"))
    )
    return labeled.toDF("player_id", "person_id", "account_count")


def _read_opponent_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairings(read_table(spark, data_dir, "game_moves")).toDF(
        "source", "target", "weight"
    )


@job
def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the opponent graph, within which ratings are comparable."""
    components = label_components(
        connected_components(_read_opponent_edges(spark, data_dir))
    )
    return components.toDF("player_id", "pool_id", "pool_size")


@job
def player_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of players who mostly play each other."""
    communities = label_components(
        find_communities(_read_opponent_edges(spark, data_dir))
    )
    return communities.toDF("player_id", "community_id", "community_size")


@job
def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by person, so that duplicate accounts aren't counted as new players."""
    return link_accounts(read_profiles(spark, data_dir))
