"""Run configuration for the CRM staging jobs.

One frozen object carries every value a run depends on, so that a run is a
pure function of (sources, config). Business labels that the CRM expects are
kept here as data rather than scattered through the pipelines.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

# Business date of the bundled source snapshot. Jobs take an explicit ``as_of``;
# this default only names the day the shipped sample sources were extracted for.
DEFAULT_AS_OF = date(2026, 12, 1)

# Source-system labels of the customer and job dimensions, and the one-character
# code the CRM stores for each. Any other label, and NULL, gets DEFAULT_SOURCE_CODE.
SOURCE_SYSTEM_CODES = (("ERP107", "1"), ("ERPR12", "2"))
DEFAULT_SOURCE_CODE = "0"

# Channel agent-type codes and the CRM account-type label of each. Codes not
# listed get no label (NULL).
AGENT_TYPE_LABELS = (
    ("REP", "Independent Rep"),
    ("PRT", "Parts Distributor"),
    ("SVC", "Factory Service"),
    ("OEM", "OEM"),
    ("DIS", "Independent Rep"),
)

# Agent types that become CRM accounts (and addresses), and those whose people
# become CRM contacts.
ACCOUNT_AGENT_TYPES = ("REP", "PRT", "SVC", "OEM", "DIS")
CONTACT_AGENT_TYPES = ("REP", "PRT", "SVC", "UPL")


@dataclass(frozen=True)
class StagingConfig:
    """Everything a staging run depends on besides its source tables.

    as_of          business date of the run; read once for every stage.
    lookback_days  fact rows loaded strictly after midnight of as_of minus this
                   many days are in the window.
    closed_day     only rows loaded before the midnight that ends as_of are in
                   the window, so that a later run of the same day sees the same
                   rows; off, there is no upper bound.
    fold_text      compare text ignoring letter case and trailing spaces, as the
                   warehouse collation does, in joins, de-duplication and grouping.
    pre_escape     double every '"' in the staged text columns the CRM loader
                   reads raw (the historical behaviour); off leaves text raw.
    """

    as_of: date = DEFAULT_AS_OF
    lookback_days: int = 10
    closed_day: bool = False
    fold_text: bool = True
    pre_escape: bool = True
    account_record_type: str = "RT-ACCOUNT"
    contact_record_type: str = "RT-CONTACT"
    default_asset_account: str = "ACCT-DEFAULT"
    ship_key_prefix: str = "D-"
    mail_key_prefix: str = "M-"
    job_key_prefix: str = "J-"
    product_separator: str = ";"
    unit_each: str = "EA"
    line_pad_width: int = 4
    unknown_office: str = "Unknown"
    source_system_codes: tuple = SOURCE_SYSTEM_CODES
    default_source_code: str = DEFAULT_SOURCE_CODE
    agent_type_labels: tuple = AGENT_TYPE_LABELS
    account_agent_types: tuple = ACCOUNT_AGENT_TYPES
    contact_agent_types: tuple = CONTACT_AGENT_TYPES
    # Widths the staging tables declare; a longer value fails the write.
    declared_widths: dict = field(
        default_factory=lambda: {
            "stg_accounts": {"warehouse_id": 244},
            "stg_addresses": {
                "oracle_address_key": 32,
                "warehouse_id": 255,
                "owner_account_name": 255,
                "job_owner_key": 255,
                "job_contractor_owner_key": 255,
            },
        }
    )

    @property
    def window_start(self) -> datetime:
        """Exclusive lower bound of the load window: midnight, lookback days before as_of."""
        start = self.as_of - timedelta(days=self.lookback_days)
        return datetime(start.year, start.month, start.day)

    def replace(self, **changes) -> "StagingConfig":
        return dataclasses.replace(self, **changes)
