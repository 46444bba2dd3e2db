"""Column expressions: lenient typing, date parsing, price formatting and rounding."""

from hanok.functions.columns import (
    format_contract_date,
    format_price,
    lenient_float,
    lenient_int,
    parse_contract_date,
    prediction_json,
    price_band,
    round_prediction,
)

__all__ = [
    "format_contract_date",
    "format_price",
    "lenient_float",
    "lenient_int",
    "parse_contract_date",
    "prediction_json",
    "price_band",
    "round_prediction",
]
