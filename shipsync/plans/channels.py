"""Channel staging: a full snapshot of the sales-channel directory turned into CRM
accounts, addresses, contacts and product lists.

Sources (see shipsync.schemas.CHANNEL_SCHEMAS): channels, continents,
channel_products, channel_regions and personnel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsync.config import StagingConfig
from shipsync.functions.decode import agent_type_label, flag_label
from shipsync.functions.text import cast_text_bounded, fold, key_concat_tolerant
from shipsync.operators.aggregates import agg_product_list, distinct_rows
from shipsync.operators.filters import filter_in_list, hierarchy_role

Sources = Mapping[str, DataFrame]

SHIP_ADDRESS_PARTS = (
    "dc_ship_addr1", "dc_ship_addr2", "dc_ship_addr3", "dc_ship_city", "dc_ship_state", "dc_ship_zip",
    "dc_ship_country",
)

ACCOUNT_COLUMNS = (
    "dc_co_name", "dc_agent_type", "dc_id_no", "dc_parent_id_no", "dc_location", "dc_phone", "dc_co_email",
    "dc_co_website", "dc_co_fax", "dc_speed_no", "dc_mail_qty", "con_name", "dc_dist_notes", "dc_active_flag",
    "dc_reg_office", "record_type_id", "products",
)


def stg_channel_products(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Each channel paired with the descriptions of the product lines it carries; duplicates kept."""
    regions, products = sources["channel_regions"], sources["channel_products"]
    x = regions.join(products, regions["dr_pro_code"] == products["pro_code"], "inner")
    return x.select("pro_desc", "dr_dc_key")


def channel_product_lists(channel_products: DataFrame, cfg: StagingConfig) -> DataFrame:
    """One row per channel: its distinct product descriptions, sorted and joined, and their count."""
    return agg_product_list(channel_products, "dr_dc_key", "pro_desc", cfg.product_separator).select(
        "dr_dc_key", "products", "product_count"
    )


def channel_ship_key(channels: DataFrame, cfg: StagingConfig) -> F.Column:
    """'D-' + first line + optional parts (NULL as '') + channel ID; NULL without first line or ID."""
    return key_concat_tolerant(["dc_ship_addr1"], SHIP_ADDRESS_PARTS[1:], cfg.ship_key_prefix, suffix=["dc_id_no"])


def stg_channel_accounts(sources: Sources, cfg: StagingConfig, channel_products: DataFrame | None = None) -> DataFrame:
    """Root and child channels of account-bearing types as CRM accounts."""
    channels = filter_in_list(sources["channels"], "dc_agent_type", cfg.account_agent_types, cfg.fold_text)
    channels = channels.where(F.col("dc_parent_id_no").isNotNull() & F.col("dc_id_no").isNotNull())
    role = hierarchy_role("dc_id_no", "dc_parent_id_no")
    channels = channels.where(role.isNotNull())
    products = channel_products if channel_products is not None else stg_channel_products(sources, cfg)
    lists = channel_product_lists(products, cfg).select(F.col("dr_dc_key").alias("_pk"), "products")
    continents = sources["continents"].select(F.col("con_key").alias("_ck"), "con_name")
    x = channels.join(continents, channels["dc_con_key"] == continents["_ck"], "left")
    x = x.join(lists, x["dc_key"] == lists["_pk"], "left")
    rows = x.select(
        "dc_co_name",
        agent_type_label("dc_agent_type", cfg).alias("dc_agent_type"),
        "dc_id_no",
        F.when(role == "root", F.lit("")).otherwise(F.col("dc_parent_id_no")).alias("dc_parent_id_no"),
        "dc_location", "dc_phone", "dc_co_email", "dc_co_website", "dc_co_fax", "dc_speed_no", "dc_mail_qty",
        "con_name", "dc_dist_notes", "dc_active_flag", "dc_reg_office",
        F.lit(cfg.account_record_type).alias("record_type_id"),
        F.col("products").cast("string").alias("products"),
    )
    return distinct_rows(rows, cfg.fold_text).select(*ACCOUNT_COLUMNS)


def stg_channel_addresses(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """A ship-to and a mail-to address row per channel of an account-bearing type, from one scan.

    The channels are dealt out evenly first: the address rows take many times the space of a compressed file, and the task
    that reads it would sort all of them.
    """
    channels = filter_in_list(sources["channels"], "dc_agent_type", cfg.account_agent_types, cfg.fold_text).hint("rebalance")
    common = [
        F.col("dc_id_no").alias("dc_id_no"),
        F.col("dc_id_no").alias("dcw_id"),
    ]
    address = [
        F.col("dc_ship_addr1").alias("address_line_1"),
        F.col("dc_ship_addr2").alias("address_line_2"),
        F.col("dc_ship_addr3").alias("address_line_3"),
        F.col("dc_ship_city").alias("address_city"),
        F.col("dc_ship_state").alias("address_state_province"),
        F.col("dc_ship_zip").alias("address_postal_code"),
        F.col("dc_ship_country").alias("address_country"),
    ]
    ship = F.struct(*common, channel_ship_key(channels, cfg).alias("warehouse_id"), *address,
                    F.lit(1).alias("ship_to"), F.lit(0).alias("mail_to"), F.col("dc_active_flag").alias("dc_active_flag"))
    mail = F.struct(*common, F.concat(F.lit(cfg.mail_key_prefix), F.col("dc_id_no")).alias("warehouse_id"), *address,
                    F.lit(0).alias("ship_to"), F.lit(1).alias("mail_to"), F.col("dc_active_flag").alias("dc_active_flag"))
    rows = channels.select(F.inline(F.array(ship, mail)))
    return distinct_rows(rows, cfg.fold_text)


def stg_channel_contacts(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """People of contact-bearing channels as CRM contacts with status labels."""
    channels = filter_in_list(sources["channels"], "dc_agent_type", cfg.contact_agent_types, cfg.fold_text).select(
        "dc_key", "dc_id_no"
    )
    people = sources["personnel"]
    x = people.join(channels, people["per_dc_key"] == channels["dc_key"], "inner")
    rows = x.select(
        F.concat(cast_text_bounded("per_id_no"), F.lit("-"), cast_text_bounded("dc_id_no")).alias("warehouse_id"),
        "per_first_name", "per_last_name", "per_mi", "per_email", "per_emp_title", "per_roletype", "per_phone",
        "per_principal", "per_lit_contact",
        flag_label("per_active", "No", "Yes").alias("per_active"),
        flag_label("per_active", "Inactive", "Active").alias("status"),
        "per_biz_record", "per_inactive_date", "per_id_no", "dc_id_no",
        F.lit(cfg.contact_record_type).alias("recordtypeid"),
    )
    return distinct_rows(rows, cfg.fold_text)


def channel_hierarchy_split(sources: Sources, cfg: StagingConfig) -> DataFrame:
    c = sources["channels"]
    return c.select("dc_id_no", "dc_parent_id_no", hierarchy_role("dc_id_no", "dc_parent_id_no").alias("role"))


def agent_type_labels(sources: Sources, cfg: StagingConfig) -> DataFrame:
    """Each distinct agent-type code with its CRM label (NULL when unlisted) and channel count."""
    c = sources["channels"]
    key = fold("dc_agent_type") if cfg.fold_text else F.col("dc_agent_type")
    g = c.groupBy(key.alias("_k")).agg(F.min("dc_agent_type").alias("dc_agent_type"), F.count(F.lit(1)).alias("channels"))
    return g.select("dc_agent_type", agent_type_label("dc_agent_type", cfg).alias("label"), "channels")


def channel_ship_keys(sources: Sources, cfg: StagingConfig) -> DataFrame:
    c = sources["channels"]
    return c.select("dc_id_no", channel_ship_key(c, cfg).alias("ship_key"))


def build_channel_stages(
    sources: Sources, cfg: StagingConfig, table: Callable[[str], DataFrame] | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the four channel tables; products are built before the accounts that list them."""
    products = (lambda: table("stg_channel_products")) if table else (lambda: stg_channel_products(sources, cfg))
    return {
        "stg_channel_products": lambda: stg_channel_products(sources, cfg),
        "stg_channel_accounts": lambda: stg_channel_accounts(sources, cfg, products()),
        "stg_channel_addresses": lambda: stg_channel_addresses(sources, cfg),
        "stg_channel_contacts": lambda: stg_channel_contacts(sources, cfg),
    }
