"""Column -> Column functions built from native Spark expressions."""

from hostlens.functions.parsing import (
    count_items,
    encode_flag,
    encode_ordinal,
    keyword_score,
    parse_double,
    parse_int,
    parse_money,
    parse_percent,
    path_segment,
    rescale,
    strict_date,
    utc_date,
)
