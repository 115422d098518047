"""Readers for the raw exports and the typed views every report starts from."""

from ledgerlens.sources.contracts import contract_addresses, current_contracts, parsed_contracts
from ledgerlens.sources.lines import (
    block_fields,
    export_fields,
    read_table,
    split_lines,
    transaction_fields,
)
from ledgerlens.sources.scams import parse_scam_reports, scam_addresses

__all__ = [
    "block_fields",
    "contract_addresses",
    "current_contracts",
    "export_fields",
    "parse_scam_reports",
    "parsed_contracts",
    "read_table",
    "scam_addresses",
    "split_lines",
    "transaction_fields",
]
