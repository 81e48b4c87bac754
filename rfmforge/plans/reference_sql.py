"""DuckDB SQL that states what the standard reports return.

The SQL follows the definitions directly (a ``lag`` window over each
customer's whole history for gaps, explicit ranks for cut points, a CASE
grid for labels) rather than the Spark plans, so comparing the two checks
the shortcuts those plans take.  Each constant is a query over views named
after the tables.
"""

from __future__ import annotations

# ------------------------------------------------------------------ fragments

LINES = """SELECT customer_id AS track_id, tranx_date, gross_amount AS amount, quantity AS orders,
  product, country, customer_type, organization FROM purchase_lines"""

FEED_TYPED = r"""SELECT record_no, cust_ref AS track_id,
  CASE WHEN regexp_full_match(trim(txn_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
       THEN TRY_CAST(replace(trim(txn_time), 'T', ' ') AS TIMESTAMP) END AS tranx_date,
  CASE WHEN regexp_full_match(trim(amount_text), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(amount_text) AS DOUBLE) END AS amount,
  CASE WHEN regexp_full_match(trim(qty_text), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(qty_text) AS DOUBLE) END AS orders,
  product, country, segment AS customer_type, amount_text, qty_text
FROM purchase_feed"""

FEED_REASON = r"""CASE WHEN cust_ref IS NULL OR regexp_full_match(cust_ref, '\s*') THEN 'missing_customer'
  WHEN tranx_date IS NULL THEN 'bad_time'
  WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad_amount'
  WHEN qty_text IS NOT NULL AND orders IS NULL THEN 'bad_quantity' END"""

LABEL_CASE = """CASE
  WHEN r = 5 AND f = 5 THEN CASE m WHEN 1 THEN 'Faithful' WHEN 2 THEN 'Potential Loyalist' WHEN 5 THEN 'Champions' ELSE 'Loyal' END
  WHEN r = 5 AND f = 4 THEN CASE m WHEN 1 THEN 'Faithful' WHEN 2 THEN 'Potential Loyalist' WHEN 5 THEN 'New' ELSE 'Loyal' END
  WHEN r = 5 AND f = 3 THEN CASE m WHEN 1 THEN 'Price Sensitive' WHEN 2 THEN 'Potential Loyalist' ELSE 'Loyal' END
  WHEN r = 5 THEN CASE m WHEN 1 THEN 'Price Sensitive' WHEN 2 THEN 'Price Sensitive' WHEN 3 THEN 'Faithful' ELSE 'New' END
  WHEN r = 4 AND f >= 4 THEN CASE m WHEN 1 THEN 'Faithful' WHEN 2 THEN 'Potential Loyalist' ELSE 'Loyal' END
  WHEN r = 4 AND f = 3 THEN CASE m WHEN 1 THEN 'Price Sensitive' WHEN 2 THEN 'Potential Loyalist' WHEN 3 THEN 'Recent' ELSE 'Loyal' END
  WHEN r = 4 THEN CASE m WHEN 1 THEN 'Price Sensitive' WHEN 2 THEN 'Price Sensitive' WHEN 3 THEN 'Faithful' ELSE 'Recent' END
  WHEN r = 3 AND f >= 3 THEN CASE m WHEN 1 THEN 'Promising' ELSE 'Potential Loyalist' END
  WHEN r = 3 THEN CASE m WHEN 3 THEN 'Faithful' WHEN 4 THEN 'Faithful' ELSE 'Promising' END
  WHEN r = 2 THEN 'At Risk'
  WHEN f >= 2 THEN CASE WHEN m <= 2 THEN 'Inactive' ELSE 'Hibernating' END
  ELSE CASE WHEN m <= 2 THEN 'Inactive' WHEN m = 3 THEN 'Hibernating' ELSE 'Cant Lose Them' END
END"""


def _upper(end: str, whole_end_day: bool) -> str:
    if whole_end_day:
        return f"tranx_date < DATE '{end}' + INTERVAL 1 DAY"
    return f"tranx_date <= TIMESTAMP '{end} 00:00:00'"


def profile_sql(tx: str, start: str, end: str, dims=(), gap_dims=None, whole_end_day=False, orders=True) -> str:
    """Profiles by the definition: lag over each customer's whole history, then filter and group."""
    dims = tuple(dims)
    gap_dims = tuple(d for d in dims if d in ("product", "organization")) if gap_dims is None else tuple(gap_dims)
    ties = [d for d in dims if d not in gap_dims]
    part = ", ".join(("track_id",) + gap_dims)
    order = ", ".join(["tranx_date ASC NULLS FIRST"] + [f"{d} ASC NULLS FIRST" for d in ties])
    keys = ", ".join(("track_id",) + dims)
    orders_col = "sum(orders::VARCHAR::DECIMAL(38,18))::DOUBLE AS total_orders," if orders else ""
    return f"""WITH t AS ({tx}),
g AS (SELECT *, date_diff('day', (lag(tranx_date) OVER (PARTITION BY {part} ORDER BY {order}))::DATE,
                tranx_date::DATE) AS lag_diff FROM t),
p AS (SELECT * FROM g WHERE tranx_date >= TIMESTAMP '{start} 00:00:00' AND {_upper(end, whole_end_day)})
SELECT {keys}, count(track_id)::BIGINT AS frequency, min(tranx_date) AS min_tranx_date,
  max(tranx_date) AS max_tranx_date, date_diff('day', max(tranx_date)::DATE, DATE '{end}')::INT AS recency,
  round(sum(amount::DECIMAL(38,10)), 2)::DOUBLE AS monetary_value, {orders_col}
  DATE '{start}' AS start_date, DATE '{end}' AS end_date, sum(lag_diff)::BIGINT AS total_latency
FROM p GROUP BY {keys}"""


def cuts_sql(profile: str, keys=()) -> str:
    """Exact cuts by rank ceil(p * n), one row per key and measure."""
    k = "".join(f"{c}, " for c in keys)
    parts = " UNION ALL ".join(
        f"SELECT {k}'{m}' AS measure, {m}::DOUBLE AS x FROM prof" for m in ("recency", "frequency", "monetary_value")
    )
    return f"""WITH prof AS ({profile}),
v AS ({parts}),
r AS (SELECT {k}measure, x, row_number() OVER (PARTITION BY {k}measure ORDER BY x) AS rn,
        count(*) OVER (PARTITION BY {k}measure) AS n FROM v WHERE x IS NOT NULL AND NOT isnan(x))
SELECT {k}measure, max(x) FILTER (WHERE rn = (n + 4) // 5) AS q20, max(x) FILTER (WHERE rn = (2 * n + 4) // 5) AS q40,
  max(x) FILTER (WHERE rn = (3 * n + 4) // 5) AS q60, max(x) FILTER (WHERE rn = (4 * n + 4) // 5) AS q80
FROM r GROUP BY {k}measure"""


def customers_sql(profile: str, keys=()) -> str:
    """Scores, code, mean, sum, tier and label against the cuts of the same keys."""
    on = " AND ".join([f"c.{c} = p.{c}" for c in keys] + ["true"])
    k = "".join(f"{c}, " for c in keys)
    wide = ", ".join(
        f"max({q}) FILTER (WHERE measure = '{m}') AS {pre}{q[1:]}"
        for m, pre in (("recency", "r"), ("frequency", "f"), ("monetary_value", "m"))
        for q in ("q20", "q40", "q60", "q80")
    )
    return f"""WITH prof AS ({profile}),
cuts AS ({cuts_sql(profile, keys)}),
w AS (SELECT {k}{wide} FROM cuts GROUP BY ALL),
s AS (SELECT p.*,
  CASE WHEN recency <= r20 THEN 5 WHEN recency <= r40 THEN 4 WHEN recency <= r60 THEN 3 WHEN recency <= r80 THEN 2 ELSE 1 END AS r,
  CASE WHEN frequency <= f20 THEN 1 WHEN frequency <= f40 THEN 2 WHEN frequency <= f60 THEN 3 WHEN frequency <= f80 THEN 4 ELSE 5 END AS f,
  CASE WHEN monetary_value <= m20 THEN 1 WHEN monetary_value <= m40 THEN 2 WHEN monetary_value <= m60 THEN 3
       WHEN monetary_value <= m80 THEN 4 ELSE 5 END AS m
  FROM prof p LEFT JOIN w c ON {on})
SELECT * EXCLUDE (r, f, m), r::INT AS r_score, f::INT AS f_score, m::INT AS m_score,
  r::VARCHAR || f::VARCHAR || m::VARCHAR AS rfm_score,
  ((200 * (r + f + m) + 3) // 6) / 100.0 AS rfm_score_avg, (r + f + m)::INT AS final_rfm_score,
  CASE WHEN r + f + m <= 6 THEN 'Low Value Segment' WHEN r + f + m <= 10 THEN 'Mid Value Segment'
       ELSE 'High Value Segment' END AS segments,
  {LABEL_CASE} AS sub_segments
FROM s"""


def _mean(units: str, count: str) -> str:
    # Mean of whole hundredths rounded half away from zero, in integer arithmetic.
    u = f"({units})::HUGEINT"
    return f"CASE WHEN {count} > 0 THEN sign({u}) * ((2 * abs({u}) + {count}) // (2 * {count})) / 100.0 END"


def _ratio(numer: str, count: str) -> str:
    # An exact decimal over a count, rounded half away from zero to 2 places:
    # the quotient is floored in whole hundredths, then the remainder decides.
    x = f"(({numer})::DECIMAL(38,18))"
    q = f"floor(abs({x}) * 100 / {count})"
    rest = f"(abs({x}) * 100 - {q}::DECIMAL(38,0) * {count})"
    rounded = f"({q} + CASE WHEN 2 * {rest} >= {count} THEN 1 ELSE 0 END)"
    return f"CASE WHEN {count} > 0 THEN sign({x}) * {rounded} / 100.0 END"


def _cents(col: str) -> str:
    return f"round({col} * 100)::BIGINT"


def summary_sql(customers: str, dims=()) -> str:
    """The segment summary by its definition."""
    d = "".join(f", {c}" for c in dims)
    return f"""WITH c AS ({customers})
SELECT segments, sub_segments{d}, count(track_id)::BIGINT AS total_customers,
  CASE WHEN min(monetary_value) IS NOT NULL THEN printf('%.2f', min(monetary_value::DECIMAL(38,2))) || '-' || printf('%.2f', max(monetary_value::DECIMAL(38,2))) END AS monetary_value_range,
  CASE WHEN min(recency) IS NOT NULL THEN min(recency)::VARCHAR || '-' || max(recency)::VARCHAR || ' days' END AS range_of_recency,
  CASE WHEN min(frequency) IS NOT NULL THEN min(frequency)::VARCHAR || '-' || max(frequency)::VARCHAR END AS range_of_frequency,
  min(monetary_value) AS min_monetary_value, max(monetary_value) AS max_monetary_value,
  min(recency) AS min_recency, max(recency) AS max_recency, min(frequency) AS min_frequency, max(frequency) AS max_frequency,
  {_mean('sum(' + _cents('monetary_value') + ')', 'count(monetary_value)')} AS avg_monetary_value,
  {_mean('sum(r_score) * 100', 'count(*)')} AS r_score, {_mean('sum(f_score) * 100', 'count(*)')} AS f_score,
  {_mean('sum(m_score) * 100', 'count(*)')} AS m_score,
  CASE WHEN min(final_rfm_score) IS NOT NULL THEN min(final_rfm_score)::VARCHAR || '-' || max(final_rfm_score)::VARCHAR END AS range_of_rfm_score,
  {_mean('sum(final_rfm_score) * 100', 'count(*)')} AS final_rfm_score,
  {_mean('sum(' + _cents('rfm_score_avg') + ')', 'count(rfm_score_avg)')} AS rfm_score_avg,
  strftime(max(start_date), '%Y-%m-%d') || '-' || strftime(max(end_date), '%Y-%m-%d') AS date_range,
  sum(recency)::BIGINT AS total_recency, sum(frequency)::BIGINT AS total_frequency,
  sum(monetary_value::DECIMAL(38,2))::DOUBLE AS total_monetary_value, sum(total_latency)::BIGINT AS total_latency,
  {_mean('sum(total_latency) * 100', 'count(total_latency)')} AS avg_latency,
  sum(total_orders::DECIMAL(38,18))::DOUBLE AS total_orders
FROM c GROUP BY segments, sub_segments{d}"""


def cells_sql(customers: str, dims=()) -> str:
    d = "".join(f", {c}" for c in dims)
    return f"""WITH c AS ({customers})
SELECT r_score, f_score, m_score{d}, any_value(segments) AS segments, any_value(sub_segments) AS sub_segments,
  any_value(rfm_score_avg) AS rfm_score_avg, max(start_date) AS start_date, max(end_date) AS end_date,
  count(track_id)::BIGINT AS total_customers, sum(recency)::BIGINT AS total_recency,
  sum(frequency)::BIGINT AS total_frequency, sum(monetary_value::DECIMAL(38,2))::DOUBLE AS total_monetary_value,
  sum(total_orders::DECIMAL(38,18))::DOUBLE AS total_orders
FROM c GROUP BY r_score, f_score, m_score{d}"""


P2024 = ("2024-01-01", "2024-12-31")
P2023 = ("2023-01-01", "2023-12-31")

PROFILE_2024 = profile_sql(LINES, *P2024)
CUSTOMERS_2024 = customers_sql(PROFILE_2024)
CUSTOMERS_2023_BY_PRODUCT = customers_sql(profile_sql(LINES, *P2023, dims=("product",)))

# ------------------------------------------------------------------ queries

CANONICAL_TRANSACTIONS_SQL = LINES
TRANSACTIONS_IN_PERIOD_SQL = f"""SELECT *, DATE '2024-01-01' AS start_date, DATE '2024-12-31' AS end_date FROM ({LINES})
WHERE tranx_date >= TIMESTAMP '2024-01-01 00:00:00' AND tranx_date <= TIMESTAMP '2024-12-31 00:00:00'"""
DEDUPE_PURCHASE_LINES_SQL = "SELECT DISTINCT * FROM purchase_lines"
CUSTOMER_PROFILE_SQL = PROFILE_2024
PROFILE_BY_PRODUCT_SQL = profile_sql(LINES, *P2024, dims=("product",))
PROFILE_BY_COUNTRY_SQL = profile_sql(LINES, *P2024, dims=("country",))
PROFILE_BY_CUSTOMER_TYPE_SQL = profile_sql(LINES, *P2024, dims=("customer_type",))
PROFILE_BY_ORGANIZATION_SQL = profile_sql(LINES, *P2024, dims=("organization",))


def gaps_sql(within=()) -> str:
    part = ", ".join(("track_id",) + tuple(within))
    cols = "".join(f"{c}, " for c in within)
    return f"""SELECT track_id, {cols}tranx_date, date_diff('day', (lag(tranx_date) OVER (PARTITION BY {part}
  ORDER BY tranx_date ASC NULLS FIRST))::DATE, tranx_date::DATE)::INT AS lag_diff FROM ({LINES})"""


PURCHASE_GAPS_SQL = gaps_sql()
PURCHASE_GAPS_BY_PRODUCT_SQL = gaps_sql(("product",))
PURCHASE_GAPS_BY_ORGANIZATION_SQL = gaps_sql(("organization",))

QUINTILE_CUTPOINTS_SQL = f"""WITH m(measure) AS (VALUES ('recency'), ('frequency'), ('monetary_value')),
c AS ({cuts_sql(PROFILE_2024)})
SELECT m.measure, q20, q40, q60, q80 FROM m LEFT JOIN c USING (measure)"""

RFM_SCORES_SQL = f"""SELECT track_id, recency, frequency, monetary_value, r_score, f_score, m_score, rfm_score,
  rfm_score_avg, final_rfm_score FROM ({CUSTOMERS_2024})"""

CUSTOMER_SEGMENTS_SQL = CUSTOMERS_2024
CUSTOMER_SEGMENTS_BY_PRODUCT_SQL = CUSTOMERS_2023_BY_PRODUCT

DEDUPED_LINES = LINES.replace("FROM purchase_lines", "FROM (SELECT DISTINCT * FROM purchase_lines)")
CUSTOMER_SEGMENTS_DEDUPED_SQL = f"""SELECT track_id, frequency, recency, monetary_value, total_orders, total_latency,
  r_score, f_score, m_score, rfm_score, segments, sub_segments
FROM ({customers_sql(profile_sql(DEDUPED_LINES, *P2024))})"""

VALUE_TIER_COUNTS_SQL = f"""SELECT segments, sub_segments, count(track_id)::BIGINT AS customers
FROM ({CUSTOMERS_2024}) GROUP BY ALL"""

SEGMENT_SUMMARY_SQL = summary_sql(CUSTOMERS_2024)
SEGMENT_SUMMARY_BY_PRODUCT_SQL = f"""SELECT * EXCLUDE (min_recency, max_recency, min_frequency, max_frequency,
  range_of_rfm_score, rfm_score_avg) FROM ({summary_sql(CUSTOMERS_2023_BY_PRODUCT, ('product',))})"""


def _summary_by(dim: str) -> str:
    customers = customers_sql(profile_sql(LINES, *P2024, dims=(dim,)))
    return f"""SELECT segments, sub_segments, {dim}, total_customers, min_monetary_value, max_monetary_value,
  avg_monetary_value, total_recency, total_frequency, total_monetary_value, total_latency, avg_latency, total_orders
FROM ({summary_sql(customers, (dim,))})"""


SEGMENT_SUMMARY_BY_COUNTRY_SQL = _summary_by("country")
SEGMENT_SUMMARY_BY_CUSTOMER_TYPE_SQL = _summary_by("customer_type")
SEGMENT_SUMMARY_BY_ORGANIZATION_SQL = _summary_by("organization")

SCORE_CELL_ROLLUP_SQL = cells_sql(CUSTOMERS_2024)
SCORE_CELL_ROLLUP_BY_PRODUCT_SQL = cells_sql(CUSTOMERS_2023_BY_PRODUCT, ("product",))

BASKET_SIZE_SQL = f"""SELECT track_id, frequency, {_ratio('total_orders::VARCHAR', 'frequency')} AS avg_basket_size,
  {_ratio('monetary_value::DECIMAL(38,2)', 'frequency')} AS avg_basket_value
FROM ({PROFILE_2024})"""

BASKET_BY_SEGMENT_SQL = f"""SELECT segments, sub_segments, sum(frequency)::BIGINT AS lines,
  {_ratio('sum(monetary_value::DECIMAL(38,2))', 'sum(frequency)')} AS avg_basket_value,
  {_ratio('sum(total_orders::DECIMAL(38,18))', 'sum(frequency)')} AS avg_basket_size
FROM ({CUSTOMERS_2024}) GROUP BY ALL"""

TOP_SPENDERS_PER_LABEL_SQL = f"""SELECT * FROM (SELECT sub_segments,
  row_number() OVER (PARTITION BY sub_segments ORDER BY monetary_value DESC, track_id ASC)::INT AS rank,
  track_id, monetary_value FROM ({CUSTOMERS_2024}) WHERE track_id IS NOT NULL AND monetary_value IS NOT NULL)
WHERE rank <= 10"""

REGISTER_ORPHANS_SQL = """SELECT customer_id, count(*)::BIGINT AS lines, min(tranx_date) AS first_sale, max(tranx_date) AS last_sale
FROM purchase_lines WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT buyer_id FROM buyers)
GROUP BY customer_id"""

DIMENSION_DRIFT_CUSTOMERS_SQL = f"""SELECT track_id, count(DISTINCT country)::BIGINT AS countries,
  count(DISTINCT customer_type)::BIGINT AS customer_types, count(DISTINCT organization)::BIGINT AS organizations
FROM ({TRANSACTIONS_IN_PERIOD_SQL}) WHERE track_id IS NOT NULL GROUP BY track_id
HAVING count(DISTINCT country) > 1 OR count(DISTINCT customer_type) > 1 OR count(DISTINCT organization) > 1"""

FEED_TYPED_ROWS_SQL = f"""SELECT record_no, track_id, tranx_date, amount, orders, product, country, customer_type
FROM ({FEED_TYPED})"""

FEED_QUARANTINE_SQL = f"""SELECT record_no, {FEED_REASON} AS reason,
  coalesce(cust_ref, '') || '|' || coalesce(txn_time, '') || '|' || coalesce(amount_text, '') || '|' || coalesce(qty_text, '') AS raw_line
FROM (SELECT f.*, t.tranx_date, t.amount, t.orders FROM purchase_feed f JOIN ({FEED_TYPED}) t USING (record_no))
WHERE {FEED_REASON} IS NOT NULL"""

NESTED_ORDERS_FLAT_SQL = """SELECT order_ref, buyer.buyer_id AS track_id, placed_at AS tranx_date,
  payment.gross_amount AS amount, item_count::DOUBLE AS orders, buyer.country AS country, buyer.buyer_type AS customer_type
FROM order_docs"""

ANALYSIS_PERIOD_BOUNDS_SQL = """WITH n AS (SELECT max(tranx_date)::DATE AS newest FROM purchase_lines),
r AS (SELECT period_id,
  CASE WHEN days IS NULL THEN start_date ELSE (newest - days * INTERVAL 1 DAY)::DATE END AS start_date,
  CASE WHEN days IS NULL THEN end_date ELSE newest END AS end_date, whole_end_day FROM analysis_periods, n)
SELECT *, CASE WHEN whole_end_day THEN (end_date + INTERVAL 1 DAY)::TIMESTAMP END AS end_bound FROM r"""

ORDERS_TX = "SELECT o_custkey::VARCHAR AS track_id, o_orderdate AS tranx_date, o_totalprice AS amount FROM orders"
RFM_JOB_ORDERS_ENTRY_SQL = f"""SELECT track_id, frequency, recency, monetary_value, total_latency, r_score, f_score, m_score,
  rfm_score, final_rfm_score, segments, sub_segments
FROM ({customers_sql(profile_sql(ORDERS_TX, '1995-01-01', '2001-08-01', orders=False))})"""

EVENTS_TX = "SELECT user_id::VARCHAR AS track_id, ts AS tranx_date, value AS amount FROM events WHERE event_type = 'purchase'"
RFM_JOB_EVENT_PURCHASES_SQL = f"""SELECT track_id, frequency, recency, monetary_value, total_latency, rfm_score, segments, sub_segments
FROM ({customers_sql(profile_sql(EVENTS_TX, '2024-01-01', '2024-01-30', whole_end_day=True, orders=False))})"""

LINES_VIEW_TX = """SELECT o.o_custkey::VARCHAR AS track_id, o.o_orderdate AS tranx_date, l.l_extendedprice AS amount,
  l.l_quantity AS orders, p.p_type AS product
FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey LEFT JOIN part p ON p.p_partkey = l.l_partkey"""
RFM_JOB_LINES_VIEW_SQL = f"""SELECT track_id, product, frequency, recency, monetary_value, total_orders, total_latency,
  rfm_score, segments, sub_segments
FROM ({customers_sql(profile_sql(LINES_VIEW_TX, '1995-01-01', '2001-08-01', dims=('product',)))})"""

ALL_SOURCES_TX = f"""SELECT track_id, tranx_date, amount, orders FROM ({LINES})
UNION ALL SELECT track_id, tranx_date, amount, orders FROM ({FEED_TYPED}) t
  WHERE record_no NOT IN (SELECT record_no FROM ({FEED_QUARANTINE_SQL}))
UNION ALL SELECT track_id, tranx_date, amount, orders FROM ({NESTED_ORDERS_FLAT_SQL})"""
RFM_ALL_SOURCES_SQL = f"""SELECT track_id, frequency, recency, monetary_value, total_orders, total_latency, rfm_score,
  segments, sub_segments FROM ({customers_sql(profile_sql(ALL_SOURCES_TX, *P2024))})"""

ORACLE_SQL = {
    "canonical_transactions": CANONICAL_TRANSACTIONS_SQL,
    "transactions_in_period": TRANSACTIONS_IN_PERIOD_SQL,
    "dedupe_purchase_lines": DEDUPE_PURCHASE_LINES_SQL,
    "customer_profile": CUSTOMER_PROFILE_SQL,
    "profile_by_product": PROFILE_BY_PRODUCT_SQL,
    "profile_by_country": PROFILE_BY_COUNTRY_SQL,
    "profile_by_customer_type": PROFILE_BY_CUSTOMER_TYPE_SQL,
    "profile_by_organization": PROFILE_BY_ORGANIZATION_SQL,
    "purchase_gaps": PURCHASE_GAPS_SQL,
    "purchase_gaps_by_product": PURCHASE_GAPS_BY_PRODUCT_SQL,
    "purchase_gaps_by_organization": PURCHASE_GAPS_BY_ORGANIZATION_SQL,
    "quintile_cutpoints": QUINTILE_CUTPOINTS_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "customer_segments_by_product": CUSTOMER_SEGMENTS_BY_PRODUCT_SQL,
    "customer_segments_deduped": CUSTOMER_SEGMENTS_DEDUPED_SQL,
    "value_tier_counts": VALUE_TIER_COUNTS_SQL,
    "segment_summary": SEGMENT_SUMMARY_SQL,
    "segment_summary_by_product": SEGMENT_SUMMARY_BY_PRODUCT_SQL,
    "segment_summary_by_country": SEGMENT_SUMMARY_BY_COUNTRY_SQL,
    "segment_summary_by_customer_type": SEGMENT_SUMMARY_BY_CUSTOMER_TYPE_SQL,
    "segment_summary_by_organization": SEGMENT_SUMMARY_BY_ORGANIZATION_SQL,
    "score_cell_rollup": SCORE_CELL_ROLLUP_SQL,
    "score_cell_rollup_by_product": SCORE_CELL_ROLLUP_BY_PRODUCT_SQL,
    "basket_size": BASKET_SIZE_SQL,
    "basket_by_segment": BASKET_BY_SEGMENT_SQL,
    "top_spenders_per_label": TOP_SPENDERS_PER_LABEL_SQL,
    "register_orphans": REGISTER_ORPHANS_SQL,
    "dimension_drift_customers": DIMENSION_DRIFT_CUSTOMERS_SQL,
    "feed_typed_rows": FEED_TYPED_ROWS_SQL,
    "feed_quarantine": FEED_QUARANTINE_SQL,
    "nested_orders_flat": NESTED_ORDERS_FLAT_SQL,
    "analysis_period_bounds": ANALYSIS_PERIOD_BOUNDS_SQL,
    "rfm_job_orders_entry": RFM_JOB_ORDERS_ENTRY_SQL,
    "rfm_job_event_purchases": RFM_JOB_EVENT_PURCHASES_SQL,
    "rfm_job_lines_view": RFM_JOB_LINES_VIEW_SQL,
    "rfm_all_sources": RFM_ALL_SOURCES_SQL,
}


# ------------------------------------------------------------------ many periods


def periods_profile_sql(tx: str, periods: str) -> str:
    """Profiles per period and customer; ``periods`` has period_id, start_date, end_date, whole_end_day."""
    return f"""WITH t AS ({tx}),
g AS (SELECT *, date_diff('day', (lag(tranx_date) OVER (PARTITION BY track_id ORDER BY tranx_date ASC NULLS FIRST))::DATE,
                tranx_date::DATE) AS lag_diff FROM t),
per AS ({periods}),
p AS (SELECT per.period_id, per.start_date, per.end_date, g.* EXCLUDE (lag_diff), g.lag_diff FROM g JOIN per
      ON g.tranx_date >= per.start_date::TIMESTAMP AND CASE WHEN per.whole_end_day
         THEN g.tranx_date < per.end_date + INTERVAL 1 DAY ELSE g.tranx_date <= per.end_date::TIMESTAMP END)
SELECT period_id, track_id, count(track_id)::BIGINT AS frequency, min(tranx_date) AS min_tranx_date,
  max(tranx_date) AS max_tranx_date, date_diff('day', max(tranx_date)::DATE, any_value(end_date))::INT AS recency,
  round(sum(amount::DECIMAL(38,10)), 2)::DOUBLE AS monetary_value,
  sum(orders::VARCHAR::DECIMAL(38,18))::DOUBLE AS total_orders,
  any_value(start_date) AS start_date, any_value(end_date) AS end_date, sum(lag_diff)::BIGINT AS total_latency
FROM p GROUP BY period_id, track_id"""


BOUNDS = ANALYSIS_PERIOD_BOUNDS_SQL.replace("FROM purchase_lines", "FROM purchase_lines")
PERIOD_PROFILES = periods_profile_sql(LINES, BOUNDS)
PERIOD_CUSTOMERS = customers_sql(PERIOD_PROFILES, ("period_id",))

CUTPOINTS_BY_PERIOD_SQL = f"""WITH m(measure) AS (VALUES ('recency'), ('frequency'), ('monetary_value')),
k AS (SELECT period_id, measure FROM analysis_periods, m),
c AS ({cuts_sql(PERIOD_PROFILES, ('period_id',))})
SELECT k.period_id, k.measure, q20, q40, q60, q80 FROM k LEFT JOIN c USING (period_id, measure)"""

PERIOD_SNAPSHOTS_SQL = f"""SELECT period_id, track_id, frequency, recency, monetary_value, total_latency, rfm_score,
  segments, sub_segments FROM ({PERIOD_CUSTOMERS})"""

SEGMENT_COUNTS_PER_PERIOD_SQL = f"""WITH c AS (SELECT period_id, segments, sub_segments, count(track_id)::BIGINT AS customers
  FROM ({PERIOD_CUSTOMERS}) GROUP BY ALL)
SELECT *, CASE WHEN sum(customers) OVER (PARTITION BY period_id) > 0
  THEN customers / sum(customers) OVER (PARTITION BY period_id) END AS share FROM c"""

QUARTERS = """SELECT period_id, start_date, end_date, whole_end_day FROM analysis_periods
WHERE period_name IN ('quarter 2024-Q2', 'quarter 2024-Q3')"""
SEGMENT_MIGRATION_SQL = f"""WITH s AS ({customers_sql(periods_profile_sql(LINES, QUARTERS), ('period_id',))}),
q AS (SELECT period_name, period_id FROM analysis_periods),
a AS (SELECT track_id, sub_segments FROM s JOIN q USING (period_id) WHERE period_name = 'quarter 2024-Q2' AND track_id IS NOT NULL),
b AS (SELECT track_id, sub_segments FROM s JOIN q USING (period_id) WHERE period_name = 'quarter 2024-Q3' AND track_id IS NOT NULL)
SELECT coalesce(a.sub_segments, 'absent') AS from_label, coalesce(b.sub_segments, 'absent') AS to_label,
  count(*)::BIGINT AS customers FROM a FULL OUTER JOIN b USING (track_id) GROUP BY ALL"""

MONTH_ENDS = """SELECT row_number() OVER (ORDER BY e) AS period_id, (e - INTERVAL 90 DAY)::DATE AS start_date, e AS end_date,
  true AS whole_end_day FROM (SELECT (DATE '2024-01-01' + INTERVAL (m) MONTH + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS e
  FROM range(12) r(m))"""
ROLLING_TRAILING_SEGMENTS_SQL = f"""SELECT end_date AS as_of, segments, count(track_id)::BIGINT AS customers
FROM ({customers_sql(periods_profile_sql(LINES, MONTH_ENDS), ('period_id',))}) GROUP BY ALL"""

JOB_LINES = """SELECT customer_id AS track_id, tranx_date, gross_amount AS amount, quantity AS orders FROM purchase_lines"""
ON_TIME_LINES = JOB_LINES + " WHERE arrived_at < TIMESTAMP '2025-01-01 00:00:00'"
LATE_ARRIVAL_IMPACT_SQL = f"""WITH a AS ({customers_sql(profile_sql(ON_TIME_LINES, *P2024))}),
b AS ({customers_sql(profile_sql(JOB_LINES, *P2024))})
SELECT track_id, a.segments AS on_time_segment, a.sub_segments AS on_time_label, b.segments AS final_segment,
  b.sub_segments AS final_label
FROM (SELECT * FROM a WHERE track_id IS NOT NULL) a FULL OUTER JOIN (SELECT * FROM b WHERE track_id IS NOT NULL) b USING (track_id)
WHERE a.segments IS DISTINCT FROM b.segments OR a.sub_segments IS DISTINCT FROM b.sub_segments"""

SEGMENT_SUMMARY_BY_REGISTER_SQL = f"""SELECT segments, sub_segments, r.country AS home_country, r.customer_type AS home_type,
  count(c.track_id)::BIGINT AS customers, round(sum(monetary_value::DECIMAL(38,2)), 2)::DOUBLE AS total_monetary_value,
  count(c.track_id) FILTER (WHERE r.buyer_id IS NULL)::BIGINT AS unregistered
FROM ({CUSTOMERS_2024}) c LEFT JOIN buyers r ON r.buyer_id = c.track_id GROUP BY ALL"""

CUSTOMER_UID_REPEATABLE_KEYS_SQL = "SELECT track_id, start_date, end_date FROM (" + PROFILE_2024 + ")"

ORACLE_SQL.update(
    {
        "cutpoints_by_period": CUTPOINTS_BY_PERIOD_SQL,
        "period_snapshots": PERIOD_SNAPSHOTS_SQL,
        "segment_counts_per_period": SEGMENT_COUNTS_PER_PERIOD_SQL,
        "segment_migration": SEGMENT_MIGRATION_SQL,
        "rolling_trailing_segments": ROLLING_TRAILING_SEGMENTS_SQL,
        "late_arrival_impact": LATE_ARRIVAL_IMPACT_SQL,
        "segment_summary_by_register": SEGMENT_SUMMARY_BY_REGISTER_SQL,
    }
)

TRAILING_90 = """SELECT 1 AS period_id, (max(tranx_date)::DATE - INTERVAL 90 DAY)::DATE AS start_date,
  max(tranx_date)::DATE AS end_date, true AS whole_end_day FROM purchase_lines"""
# The trailing-days job's customer table without its free uid column.
TRAILING_JOB_CUSTOMERS_SQL = f"""SELECT * EXCLUDE (period_id)
FROM ({customers_sql(periods_profile_sql(JOB_LINES, TRAILING_90), ('period_id',))})"""

CLEAN_FEED_TX = f"""SELECT track_id, tranx_date, amount, orders FROM ({FEED_TYPED})
WHERE record_no NOT IN (SELECT record_no FROM ({FEED_QUARANTINE_SQL}))"""
RFM_JOB_TEXT_FEED_SQL = f"""SELECT track_id, frequency, recency, monetary_value, total_orders, r_score, f_score, m_score,
  rfm_score, segments, sub_segments FROM ({customers_sql(profile_sql(CLEAN_FEED_TX, '2024-01-01', '2024-06-30'))})"""

NESTED_TX = "SELECT track_id, tranx_date, amount, orders FROM (" + NESTED_ORDERS_FLAT_SQL + ")"
RFM_JOB_NESTED_ORDERS_SQL = f"""SELECT track_id, frequency, recency, monetary_value, total_orders, total_latency,
  r_score, f_score, m_score, rfm_score, segments, sub_segments
FROM ({customers_sql(profile_sql(NESTED_TX, '2023-07-01', '2024-06-30'))})"""

ORACLE_SQL.update({"rfm_job_text_feed": RFM_JOB_TEXT_FEED_SQL, "rfm_job_nested_orders": RFM_JOB_NESTED_ORDERS_SQL})
