"""DuckDB SQL that states what the reports in :mod:`rfmforge.plans.customer_reports` return."""

from __future__ import annotations

from rfmforge.plans.reference_sql import CUSTOMERS_2024, JOB_LINES, LINES, P2023, PROFILE_2024, customers_sql, cuts_sql, periods_profile_sql, profile_sql

GROSS = "coalesce(round(sum(amount::DECIMAL(38,10)), 2), 0)::DOUBLE AS gross"

QUARTERS_2022_2024 = """SELECT row_number() OVER (ORDER BY s) AS period_id, s::DATE AS start_date,
  (s + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE AS end_date, true AS whole_end_day
FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 3 MONTH) t(s)"""
QUARTER_LABELS = f"""SELECT * FROM ({customers_sql(periods_profile_sql(JOB_LINES, QUARTERS_2022_2024), ('period_id',))})
WHERE track_id IS NOT NULL"""

CUSTOMER_LABEL_HISTORY_SQL = f"""WITH q AS ({QUARTER_LABELS}),
r AS (SELECT *, period_id - row_number() OVER (PARTITION BY track_id, sub_segments ORDER BY period_id) AS run FROM q),
i AS (SELECT track_id, min(start_date) AS valid_from, max(end_date) AS valid_to, sub_segments, count(*)::INT AS quarters
  FROM r GROUP BY track_id, sub_segments, run)
SELECT *, lag(sub_segments) OVER (PARTITION BY track_id ORDER BY valid_from) AS previous_label FROM i"""

SALES_BY_EARLIER_LABEL_SQL = f"""WITH q AS ({QUARTER_LABELS}),
l AS (SELECT *, date_trunc('quarter', tranx_date)::DATE AS quarter_start FROM ({JOB_LINES}) WHERE track_id IS NOT NULL AND tranx_date IS NOT NULL),
e AS (SELECT l.*, (SELECT arg_max(q.sub_segments, q.start_date) FROM q WHERE q.track_id = l.track_id AND q.end_date < l.quarter_start) AS label FROM l)
SELECT quarter_start, coalesce(label, 'absent') AS earlier_label, count(DISTINCT track_id)::BIGINT AS customers, count(*)::BIGINT AS lines, {GROSS}
FROM e GROUP BY ALL"""

COHORT_RETENTION_SQL = f"""WITH l AS (SELECT *, date_trunc('month', tranx_date)::DATE AS month,
    date_trunc('month', min(tranx_date) OVER (PARTITION BY track_id))::DATE AS cohort_month
  FROM ({JOB_LINES}) WHERE track_id IS NOT NULL AND tranx_date IS NOT NULL),
s AS (SELECT cohort_month, count(DISTINCT track_id) AS cohort_size FROM l GROUP BY 1),
g AS (SELECT cohort_month, cohort_size, unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM l)) + 1)) AS months_since FROM s)
SELECT g.cohort_month, g.months_since::INT AS months_since, cohort_size::BIGINT AS cohort_size, count(DISTINCT track_id)::BIGINT AS active_customers,
  count(DISTINCT track_id) / cohort_size AS retention, {GROSS}
FROM g LEFT JOIN l ON l.cohort_month = g.cohort_month AND date_diff('month', l.cohort_month, l.month) = g.months_since
GROUP BY g.cohort_month, g.months_since, cohort_size"""

OVERDUE_CUSTOMERS_SQL = """WITH d AS (SELECT DISTINCT customer_id, tranx_date::DATE AS day FROM purchase_lines WHERE tranx_date IS NOT NULL),
g AS (SELECT *, date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap FROM d WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id AS track_id, count(*)::BIGINT AS purchase_days, max(gap)::INT AS longest_gap, avg(gap) AS mean_gap,
  date_diff('day', max(day), (SELECT max(day) FROM d))::INT AS days_silent FROM g GROUP BY customer_id)
SELECT * FROM c WHERE purchase_days > 1 AND days_silent > longest_gap"""

LABEL_CATEGORY_MIX_SQL = f"""WITH l AS (SELECT t.*, c.sub_segments FROM ({LINES}) t JOIN ({CUSTOMERS_2024}) c ON t.track_id IS NOT DISTINCT FROM c.track_id
  WHERE tranx_date >= TIMESTAMP '2024-01-01' AND tranx_date <= TIMESTAMP '2024-12-31')
SELECT sub_segments, product, count(DISTINCT track_id)::BIGINT AS customers, count(*)::BIGINT AS lines,
  round(sum(amount::DECIMAL(38,10)), 2)::DOUBLE AS gross, count(*) / sum(count(*)) OVER (PARTITION BY sub_segments) AS line_share,
  (count(*) / sum(count(*)) OVER (PARTITION BY sub_segments)) / (sum(count(*)) OVER (PARTITION BY product) / sum(count(*)) OVER ()) AS affinity
FROM l GROUP BY sub_segments, product"""

CHURN_RATE_BY_LABEL_SQL = f"""WITH c AS ({customers_sql(profile_sql(JOB_LINES, '2023-10-01', '2024-09-30', whole_end_day=True))})
SELECT coalesce(sub_segments, 'absent') AS sub_segments, count(*)::BIGINT AS labelled, (count(*) FILTER (WHERE churned = 1))::BIGINT AS churned,
  (count(*) FILTER (WHERE churned = 1)) / count(*) AS churn_rate
FROM retention_labels r LEFT JOIN c ON c.track_id = r.customer_id WHERE as_of = DATE '2024-10-01' GROUP BY 1"""

LINE_ACCOUNTING_SQL = f"""WITH l AS (SELECT *, CASE WHEN tranx_date IS NULL THEN 'no_time' WHEN tranx_date < TIMESTAMP '2024-01-01' THEN 'before_period'
    WHEN tranx_date > TIMESTAMP '2024-12-31' THEN 'after_period' WHEN track_id IS NULL THEN 'no_customer' ELSE 'counted' END AS fate, 1 AS line
  FROM ({JOB_LINES}))
SELECT fate, count(line)::BIGINT AS lines, (count(line) - count(amount))::BIGINT AS without_amount, {GROSS}
FROM (VALUES ('no_time'), ('before_period'), ('after_period'), ('no_customer'), ('counted')) f(fate) LEFT JOIN l USING (fate) GROUP BY fate"""

_BARE = "translate(trim({0}, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
CUSTOMER_ID_SPELLINGS_SQL = f"""WITH s AS (SELECT customer_id AS spelling, 'l' AS source FROM purchase_lines UNION ALL SELECT cust_ref, 'r' FROM purchase_feed
  UNION ALL SELECT buyer.buyer_id, 'o' FROM order_docs),
c AS (SELECT spelling, {_BARE.format('spelling')} AS bare, (count(*) FILTER (WHERE source = 'l'))::BIGINT AS lines,
  (count(*) FILTER (WHERE source = 'r'))::BIGINT AS records, (count(*) FILTER (WHERE source = 'o'))::BIGINT AS orders FROM s GROUP BY spelling),
b AS (SELECT {_BARE.format('buyer_id')} AS bare, list(buyer_id) AS ids FROM buyers GROUP BY 1)
SELECT spelling, lines, records, orders, (count(*) OVER (PARTITION BY c.bare))::BIGINT AS spellings,
  CASE WHEN len(ids) = 1 THEN ids[1] WHEN list_contains(ids, spelling) THEN spelling END AS registered_id
FROM c LEFT JOIN b ON b.bare = c.bare WHERE c.bare != ''"""

MONTH_ENDS_2024 = """SELECT row_number() OVER (ORDER BY s) AS period_id, DATE '2024-01-01' AS start_date,
  (s + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS end_date, false AS whole_end_day
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(s)"""
YEAR_TO_DATE_CLOSE_SQL = f"""SELECT start_date, end_date, segments, sub_segments, count(track_id)::BIGINT AS total_customers,
  sum(frequency)::BIGINT AS total_frequency, sum(monetary_value::DECIMAL(38,2))::DOUBLE AS total_monetary_value,
  sum(total_latency)::BIGINT AS total_latency, sum(total_orders::DECIMAL(38,18))::DOUBLE AS total_orders, count(*)::BIGINT AS customer_rows
FROM ({customers_sql(periods_profile_sql(JOB_LINES, MONTH_ENDS_2024), ('period_id',))}) GROUP BY ALL"""

# The grid of labels is applied to the 2024 profiles with the cuts of 2023 in place of their own.
FIXED_SCALE_CUSTOMERS_SQL = "SELECT track_id, frequency, recency, monetary_value, total_orders, total_latency, r_score, f_score, m_score, rfm_score, final_rfm_score, segments, sub_segments FROM (" + customers_sql(
    PROFILE_2024
).replace(cuts_sql(PROFILE_2024), cuts_sql(profile_sql(JOB_LINES, *P2023))) + ")"

SQL = {
    "year_to_date_close": YEAR_TO_DATE_CLOSE_SQL,
    "customer_label_history": CUSTOMER_LABEL_HISTORY_SQL,
    "sales_by_earlier_label": SALES_BY_EARLIER_LABEL_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "overdue_customers": OVERDUE_CUSTOMERS_SQL,
    "label_category_mix": LABEL_CATEGORY_MIX_SQL,
    "churn_rate_by_label": CHURN_RATE_BY_LABEL_SQL,
    "line_accounting": LINE_ACCOUNTING_SQL,
    "customer_id_spellings": CUSTOMER_ID_SPELLINGS_SQL,
    "fixed_scale_customers": FIXED_SCALE_CUSTOMERS_SQL,
}
