"""Column -> Column helpers shared by the models."""

from ledgerloom.functions.columns import (
    AMOUNT,
    MONEY,
    OPEN_END_DATE,
    OPEN_END_TIMESTAMP,
    PRICE,
    QUANTITY,
    RATE,
    convert_amount,
    epoch_instant,
    instant,
    is_exactly,
    line_amount,
    load_day_close,
    money,
    utc_day,
    utc_midnight,
)
