"""Column names shared across tables and jobs."""

ID = "id"
SHOP = "shop_id"
ITEM = "item_id"
CATEGORY = "item_category_id"
MONTH = "date_block_num"

SALE_DATE = "sale_date"
RECEIVED_AT = "received_at"
PRICE = "item_price"
UNITS = "item_cnt_day"

# TOTAL is a month's net units; LABEL is the same value clipped to the forecast range.
TOTAL = "total"
LABEL = "item_cnt_month"
PREDICTION = "prediction"

# A time series stored as a map from month to value; see shelfcast.functions.history.
HISTORY = "history"

PAIR_KEYS = [SHOP, ITEM]
CELL_KEYS = [SHOP, ITEM, MONTH]
