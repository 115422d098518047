"""Field layouts of the CSV exports and the scam lists.

Each export field has a kind that decides how a piece of text becomes a value:

``string``   the piece as given, untrimmed; an empty piece is NULL
``bigint``   an optional sign and ASCII digits after trimming white space, fitting 64 bits
``wei``      the same digits, at most 38 of them, as ``decimal(38,0)``
"""

from __future__ import annotations

# Transaction export: field name and kind, in file order.
TRANSACTION_FIELDS: list[tuple[str, str]] = [
    ("hash", "string"),
    ("nonce", "bigint"),
    ("block_hash", "string"),
    ("block_number", "bigint"),
    ("transaction_index", "bigint"),
    ("from_address", "string"),
    ("to_address", "string"),
    ("value", "wei"),
    ("gas", "bigint"),
    ("gas_price", "wei"),
    ("input", "string"),
    ("block_timestamp", "bigint"),
    ("max_fee_per_gas", "wei"),
    ("max_priority_fee_per_gas", "wei"),
    ("transaction_type", "bigint"),
]

# Block export: field name and kind, in file order.
BLOCK_FIELDS: list[tuple[str, str]] = [
    ("number", "bigint"),
    ("hash", "string"),
    ("parent_hash", "string"),
    ("nonce", "string"),
    ("sha3_uncles", "string"),
    ("logs_bloom", "string"),
    ("transactions_root", "string"),
    ("state_root", "string"),
    ("receipts_root", "string"),
    ("miner", "string"),
    ("difficulty", "wei"),
    ("total_difficulty", "wei"),
    ("size", "bigint"),
    ("extra_data", "string"),
    ("gas_limit", "bigint"),
    ("gas_used", "bigint"),
    ("timestamp", "bigint"),
    ("transaction_count", "bigint"),
    ("base_fee_per_gas", "wei"),
]

# Receipt export: field name and kind, in file order.
RECEIPT_FIELDS: list[tuple[str, str]] = [
    ("transaction_hash", "string"),
    ("block_number", "bigint"),
    ("gas_used", "bigint"),
    ("status", "string"),
]

# Contract export, as CSV fields with double quotes protecting commas.
CONTRACT_CSV_SCHEMA = (
    "address string, bytecode string, function_sighashes string, is_erc20 string, block_number string"
)

# First field of each export's header line.
TRANSACTION_HEADER = "hash"
BLOCK_HEADER = "number"
CONTRACT_HEADER = "address"
RECEIPT_HEADER = "transaction_hash"

TRANSACTION_WIDTH = len(TRANSACTION_FIELDS)
BLOCK_WIDTH = len(BLOCK_FIELDS)
CONTRACT_MIN_WIDTH = 5
RECEIPT_WIDTH = len(RECEIPT_FIELDS)

# One reported scam, one JSON object per document.
SCAM_SCHEMA = (
    "id bigint, name string, url string, coin string, category string, subcategory string, "
    "description string, addresses array<string>, reporter string, ip string, status string"
)

# One filing of a scam report, one JSON object per document.
SCAM_FILING_SCHEMA = "scam_id bigint, reported_at bigint"


def field_index(fields: list[tuple[str, str]], name: str) -> int:
    for i, (field, _) in enumerate(fields):
        if field == name:
            return i
    raise KeyError(name)

