"""Customer accounts beyond the daily window: the companies behind job sites, and what each account has received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipsync.config import StagingConfig
from shipsync.functions.dates import date_from_key
from shipsync.functions.text import fold_if, trim_spaces
from shipsync.operators.components import components
from shipsync.operators.filters import filter_current_rows, filter_equals
from shipsync.operators.tables import assign_identity, materialised
from shipsync.plans.shipments import Sources, account_rows, eligible_facts, stg_accounts
from shipsync.sources.loads import LoadStore


def company_key(name: str | Column) -> Column:
    """The letters and digits of a company name, ignoring case; NULL if it has none."""
    letters = F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]", ""))
    return F.when(letters != "", letters)


def job_party_accounts(sources: Sources) -> DataFrame:
    """The customer account of each current job's owner and general contractor, by company name.

    Returns (dj_job_key, job_owner_key, owner_account_name, owner_matches, job_contractor_owner_key,
    contractor_matches). A party is linked only if exactly one account has its name; the number of matches tells why
    others aren't. Accounts are reduced to one row per name before the join, so a name that many jobs share costs
    nothing extra.
    """
    billto = filter_current_rows(sources["dim_billto"], "dcb_current_row")
    names = billto.select(company_key("dcb_customer_name").alias("company"), F.col("dcb_oracle_customer_number").alias("account"), trim_spaces("dcb_customer_name").alias("name"))
    per_account = names.where(F.col("company").isNotNull()).groupBy("company", "account").agg(F.min("name").alias("name"))
    companies = per_account.groupBy("company").agg(F.count("*").alias("matches"), F.min("account").alias("account"), F.min("name").alias("name"))

    jobs = filter_current_rows(sources["dim_job"], "dj_current_row").select(
        "dj_job_key", company_key("dj_owner_name").alias("owner"), company_key("dj_general_contractor_name").alias("contractor")
    )
    for party in ("owner", "contractor"):
        found = companies.select(
            F.col("company").alias(party), F.col("matches").alias(f"{party}_matches"),
            F.when(F.col("matches") == 1, F.col("account")).alias(f"{party}_account"), F.when(F.col("matches") == 1, F.col("name")).alias(f"{party}_name"),
        )
        jobs = jobs.join(found, party, "left")
    return jobs.select(
        "dj_job_key", F.col("owner_account").alias("job_owner_key"), F.col("owner_name").alias("owner_account_name"),
        F.coalesce("owner_matches", F.lit(0)).alias("owner_matches"), F.col("contractor_account").alias("job_contractor_owner_key"),
        F.coalesce("contractor_matches", F.lit(0)).alias("contractor_matches"),
    )


def account_groups(sources: Sources) -> DataFrame:
    """Customer accounts that share a company name or an e-mail address, directly or through others.

    Returns (customer_number, group_id, accounts): the group's smallest customer number and its size. Each name
    and address links its accounts to the smallest of them, so one that very many share adds no more links than it has accounts.
    """
    billto = filter_current_rows(sources["dim_billto"], "dcb_current_row")
    email = F.lower(trim_spaces("dcb_email"))
    signs = F.array(F.struct(F.lit("name").alias("kind"), company_key("dcb_customer_name").alias("value")), F.struct(F.lit("email").alias("kind"), F.when(email != "", email).alias("value")))
    held = billto.select(F.col("dcb_oracle_customer_number").alias("b"), F.explode(signs).alias("sign")).where("sign.value IS NOT NULL").distinct()
    links = held.join(held.groupBy("sign").agg(F.min("b").alias("a")), "sign").where("a < b").select("a", "b").distinct()
    group = components(materialised(links)).select(F.col("id").alias("customer_number"), "component")
    accounts = billto.select(F.col("dcb_oracle_customer_number").alias("customer_number")).distinct()
    grouped = accounts.join(group, "customer_number", "left").select("customer_number", F.coalesce("component", "customer_number").alias("group_id"))
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("accounts")), "group_id").select("customer_number", "group_id", "accounts")


def order_account_repair(sources: Sources, cfg: StagingConfig) -> tuple[DataFrame, DataFrame]:
    """Orders without an account because all their shipments point at superseded customer versions, and accounts to add.

    The first result is (so_number, customer_number, shipments, current_billto_key, account_staged): the customer the
    shipments name, its current version if there is one, and whether that customer is staged anyway. The second holds
    the accounts of customers that have a current version but aren't staged, like rows of stg_accounts.
    """
    f = cfg.fold_text
    billto, lines = sources["dim_billto"], sources["dim_order_info"]
    keys = eligible_facts(sources, cfg).select("fs_shipments_key", "fs_order_info_key", "fs_customer_billto_key").distinct()
    found = keys.join(lines, keys["fs_order_info_key"] == lines["doi_order_info_key"]).join(billto, keys["fs_customer_billto_key"] == billto["dcb_customer_billto_key"])
    rows = found.select(
        fold_if("doi_sales_order_number", f).alias("order"), fold_if("dcb_oracle_customer_number", f).alias("customer"), "fs_shipments_key",
        F.col("doi_sales_order_number").alias("so_number"), F.col("dcb_oracle_customer_number").alias("customer_number"), "dcb_current_row",
    )
    linked = rows.where("dcb_current_row = 1").select("order").distinct()
    lost = rows.join(linked, "order", "left_anti").groupBy("order", "customer").agg(
        F.min("so_number").alias("so_number"), F.min("customer_number").alias("customer_number"), F.count_distinct("fs_shipments_key").alias("shipments")
    )
    current = filter_current_rows(billto, "dcb_current_row")
    newest = current.groupBy(fold_if("dcb_oracle_customer_number", f).alias("customer")).agg(F.max("dcb_customer_billto_key").alias("current_billto_key"))
    staged = stg_accounts(sources, cfg, with_id=False).select(fold_if("warehouse_id", f).alias("customer"), F.lit(True).alias("staged")).distinct()
    repaired = materialised(lost.join(newest, "customer", "left").join(staged, "customer", "left").select(
        "so_number", "customer_number", "shipments", "current_billto_key", F.coalesce("staged", F.lit(False)).alias("account_staged")
    ))
    missing = repaired.where(~F.col("account_staged")).select(F.col("current_billto_key").alias("dcb_customer_billto_key")).distinct()
    added = account_rows(current.join(missing, "dcb_customer_billto_key", "left_semi"), cfg)
    return repaired, assign_identity(added, added.columns)


def shipped_totals(facts: DataFrame) -> DataFrame:
    """Equipment shipped and not returned, summed per bill-to and product key; each shipment counts once."""
    shipped = filter_equals(facts, {"fs_equipment": 1, "fs_returned": 0})
    once = shipped.select("fs_shipments_key", "fs_customer_billto_key", "fs_product_key", "fs_quantity", "fs_shipdate_key").distinct()
    day = date_from_key("fs_shipdate_key")
    return once.groupBy("fs_customer_billto_key", "fs_product_key").agg(
        F.count("*").alias("shipments"), F.coalesce(F.sum("fs_quantity"), F.lit(0)).alias("units"),
        F.min(day).alias("first_ship_date"), F.max(day).alias("last_ship_date"),
    )


def add_new_loads(spark: SparkSession, facts: DataFrame, target: str) -> bool:
    """Sum the shipments loaded since the last call and add the totals to the stored ones; false without any.

    Only whole days are summed, up to the one before the newest, which may still grow. Copies of a shipment are
    loaded at the same time, so none is counted in two loads.
    """
    store = LoadStore(spark, target)
    loads = store.loads()
    last = facts.agg(F.to_date(F.max("fs_etl_load_date")).cast("timestamp_ntz")).first()[0]
    if last is None or loads and str(last) <= loads[-1].mark:
        return False
    new = facts.where(f"fs_etl_load_date < '{last}'")
    if loads:
        new = new.where(f"fs_etl_load_date >= '{loads[-1].mark}'")
    return store.append(f"before {last}", {"totals": shipped_totals(new)}, str(last)) is not None


def account_installed_base(spark: SparkSession, sources: Sources, target: str) -> DataFrame:
    """Equipment each customer has received, per product family, over the whole history.

    Returns (customer_number, product_family, shipments, units, first_ship_date, last_ship_date). Totals of past
    loads are kept by dimension key, so only new shipments are read again, and a dimension row that is corrected
    later counts in its new form. All versions of a customer count together.
    """
    facts = sources["fact_shipments"]
    add_new_loads(spark, facts, target)
    store = LoadStore(spark, target)
    kept, loads = store.read("totals"), store.loads()
    totals = shipped_totals(facts.where(f"fs_etl_load_date >= '{loads[-1].mark}'") if loads else facts)
    if kept is not None:
        totals = totals.unionByName(kept.drop("load"))
    customers = sources["dim_billto"].select(F.col("dcb_customer_billto_key").alias("fs_customer_billto_key"), F.col("dcb_oracle_customer_number").alias("customer_number"))
    products = sources["dim_product"].select(F.col("dep_equipment_product_key").alias("fs_product_key"), F.col("dep_equipment_product_family").alias("product_family"))
    joined = totals.join(customers, "fs_customer_billto_key", "left").join(products, "fs_product_key", "left")
    return joined.groupBy("customer_number", "product_family").agg(
        F.sum("shipments").alias("shipments"), F.sum("units").alias("units"),
        F.min("first_ship_date").alias("first_ship_date"), F.max("last_ship_date").alias("last_ship_date"),
    )
