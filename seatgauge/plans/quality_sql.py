"""DuckDB SQL equivalents of the queries in ``quality``."""

from seatgauge.plans.competitor_flights_sql import (
    DAILY_COMPETITOR_FARES,
    SCORING_FEATURES,
    UPCOMING_COMPETITOR_FARES,
)
from seatgauge.plans.fragments_sql import (
    ALL_QUOTES,
    BUSINESS_DATE_EXPR,
    COMPETITOR_FLIGHT,
    NUMERIC_ARRAY,
    NUMERIC_INPUTS,
    OWN_FLIGHT,
    TIME_PATTERN,
    same,
)
from seatgauge.plans.model_inputs_sql import FEATURE_COLUMNS
from seatgauge.plans.own_flights_sql import (
    DAILY_OWN_FARES,
    DOMESTIC_INVENTORY,
    NUMBERED_OBSERVATIONS,
    REPAIRED_PRICES,
    TRAINING_FEATURES,
)

VALIDATE_FARE_QUOTES = f"""
WITH checked AS (
    SELECT family, country,
           source || observation_date || origin || destination || outbound_flight_no || outbound_departure_date
               IS NULL AS missing_field,
           coalesce(is_one_way NOT IN (0, 1), true) AS bad_flag,
           origin NOT SIMILAR TO '[A-Z]{{3}}' OR destination NOT SIMILAR TO '[A-Z]{{3}}' AS bad_code,
           outbound_flight_no NOT SIMILAR TO '[A-Z0-9]{{2}}[0-9]+'
               OR inbound_flight_no NOT SIMILAR TO '[A-Z0-9]{{2}}[0-9]+' AS bad_designator,
           outbound_departure_time NOT SIMILAR TO {TIME_PATTERN}
               OR inbound_departure_time NOT SIMILAR TO {TIME_PATTERN} AS bad_time,
           list_bool_or([NOT (isfinite(price) AND price > 0) FOR price IN [price_exc, price_outbound, price_inbound]])
               AS bad_price,
           is_one_way = 0 AND list_count([price_outbound, price_inbound]) = 1 AS half_priced,
           outbound_departure_date < observation_date AS departed,
           '' IN (outbound_travel_stop_over, inbound_travel_stop_over) AS blank_stop,
           count(*) OVER (PARTITION BY family, country) AS total
    FROM ({ALL_QUOTES})
)
SELECT family, country, rule, count(*) AS quotes, count(*) / total AS share
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (family, country, total)) INTO NAME rule VALUE is_broken)
WHERE is_broken
GROUP BY family, country, rule, total
"""

FEED_LATENESS = f"""
WITH arrivals AS (
    SELECT family, country, {BUSINESS_DATE_EXPR} AS business_date, business_date - observation_date AS delay
    FROM ({ALL_QUOTES})
)
SELECT family, country, business_date, count(*) AS quotes, count(*) FILTER (delay > 0) AS late_quotes,
       count(*) - count(delay) AS undated_quotes, max(delay) AS max_delay, avg(delay) AS mean_delay
FROM arrivals
GROUP BY ALL
"""

SOURCE_OUTAGES = f"""
WITH absent AS (
    SELECT country, competitor, DATE '2024-01-04' + unnest(range(28))::INT AS day FROM competitors
    EXCEPT
    SELECT country, competitor, observation_date FROM ({DAILY_COMPETITOR_FARES})
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY country, competitor ORDER BY day))::INT AS run FROM absent
)
SELECT country, competitor, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       max(day) + 20 AS blocked_until, max(day) + 20 >= DATE '2024-01-31' AS blocks_today
FROM runs
GROUP BY country, competitor, run
"""

TRAINING_FLIGHT_OUTCOMES = f"""
WITH flights AS (
    SELECT {OWN_FLIGHT}, count(*) AS entries, count(*) - count(price) AS missing_prices,
           bool_or(ap = 0) AS has_flown, bool_or(pos <= 16 AND lf IS NULL) AS is_short
    FROM ({NUMBERED_OBSERVATIONS})
    GROUP BY ALL
), unpriced AS (
    SELECT DISTINCT {OWN_FLIGHT} FROM ({REPAIRED_PRICES}) WHERE price IS NULL
)
SELECT {OWN_FLIGHT}, entries, missing_prices,
       CASE WHEN NOT has_flown THEN 'cancelled'
            WHEN entries <> 36 THEN 'wrong_length'
            WHEN EXISTS (FROM unpriced WHERE {same("unpriced", "flights", OWN_FLIGHT)}) THEN 'unpriced'
            WHEN is_short THEN 'short_curve'
            ELSE 'usable' END AS outcome
FROM flights
"""

FARE_MATCH_AUDIT = f"""
WITH seats AS (
    SELECT *, flight_no::VARCHAR AS number, row_number() OVER () AS snapshot FROM ({DOMESTIC_INVENTORY}) WHERE ap <= 35
), judged AS (
    SELECT country, route,
           CASE WHEN count(*) FILTER (fares.flight_no[3:] = number) > 1 THEN 'several'
                WHEN count(price) FILTER (fares.flight_no[3:] = number) = 1 THEN 'priced'
                WHEN bool_or(fares.flight_no[3:] = number) THEN 'null_price'
                WHEN bool_or(ltrim(fares.flight_no[3:], '0') = number) THEN 'zero_padded'
                ELSE 'absent' END AS outcome
    FROM seats LEFT JOIN ({DAILY_OWN_FARES}) fares USING (country, route, departure_date, observation_date)
    GROUP BY country, route, snapshot
)
SELECT country, route, outcome, count(*) AS snapshots,
       count(*) / sum(count(*)) OVER (PARTITION BY country, route) AS share
FROM judged
GROUP BY country, route, outcome
"""

PRICE_GAPS = f"""
WITH entries AS (
    SELECT *, count(price) OVER history AS gap, lag(price) OVER history AS below, lead(price) OVER history AS above
    FROM ({NUMBERED_OBSERVATIONS})
    WINDOW history AS (PARTITION BY {OWN_FLIGHT} ORDER BY pos)
)
SELECT {OWN_FLIGHT}, min(pos) AS first_pos, count(*) AS gap_length, min(ap) AS first_ap, max(ap) AS last_ap,
       max(below) AS later_price, max(above) AS earlier_price,
       CASE WHEN later_price IS NULL AND earlier_price IS NULL THEN 'whole'
            WHEN later_price IS NULL THEN 'leading'
            WHEN earlier_price IS NULL THEN 'trailing'
            ELSE 'inner' END AS kind
FROM entries
WHERE price IS NULL
GROUP BY {OWN_FLIGHT}, gap
"""

SCORING_COVERAGE = f"""
WITH upcoming AS (
    SELECT {COMPETITOR_FLIGHT}, count(*) AS entries, count(price) AS prices
    FROM ({UPCOMING_COMPETITOR_FARES})
    GROUP BY ALL
)
SELECT country, competitor, count(entries) AS flights, count(*) FILTER (entries < 21) AS incomplete,
       count(*) FILTER (entries = 21 AND prices < 21) AS unpriced, count(*) FILTER (prices = 21) AS scorable,
       CASE WHEN flights = 0 THEN 'no_data' WHEN scorable = 0 THEN 'no_usable_flights' ELSE 'ok' END AS status
FROM (SELECT DISTINCT country, competitor FROM competitors) LEFT JOIN upcoming USING (country, competitor)
GROUP BY country, competitor
"""

UNSEEN_FEATURE_LEVELS = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY country, competitor) AS total FROM ({SCORING_FEATURES})
), levels AS (
    SELECT country, competitor, total, unnest(['day', 'hr', 'month', 'route']) AS kind,
           unnest(['day_' || day, 'hr_' || departure_hour, 'month_' || month, 'route_' || route]) AS name
    FROM counted
)
SELECT country, competitor, name, kind, count(*) AS flights, count(*) / total AS share
FROM levels ANTI JOIN ({FEATURE_COLUMNS}) USING (country, name)
WHERE name IS NOT NULL
GROUP BY country, competitor, name, kind, total
"""

_FEATURE_VALUES = (
    f"unnest({NUMERIC_INPUTS}) AS name, round_even(unnest({NUMERIC_ARRAY}), 6) AS value"
)

FEATURE_DRIFT = f"""
WITH rivals AS (
    SELECT country, competitor, {_FEATURE_VALUES} FROM ({SCORING_FEATURES})
), own AS (
    SELECT *, count(*) AS copies FROM (SELECT country, {_FEATURE_VALUES} FROM ({TRAINING_FEATURES})) GROUP BY ALL
), samples AS (
    SELECT country, competitor, name, value, copies AS own_rows, 0 AS rival_rows
    FROM own JOIN (SELECT DISTINCT country, competitor FROM rivals) USING (country)
    UNION ALL
    SELECT *, 0, 1 FROM rivals WHERE country IN (SELECT country FROM own)
), shares AS (
    SELECT *, sum(own_rows) OVER at_most / sum(own_rows) OVER whole
              - sum(rival_rows) OVER at_most / sum(rival_rows) OVER whole AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY country, competitor, name), at_most AS (whole ORDER BY value)
)
SELECT country, competitor, name, sum(own_rows)::BIGINT AS training_rows, sum(rival_rows)::BIGINT AS scoring_rows,
       max(abs(gap)) AS distance
FROM shares
GROUP BY ALL
"""

RECONCILE_FARE_TABLES = f"""
WITH surplus AS (
    SELECT quote_id, 'history' AS family FROM (FROM fare_history EXCEPT ALL FROM fare_feed)
    UNION ALL
    SELECT quote_id, 'feed' FROM (FROM fare_feed EXCEPT ALL FROM fare_history)
), disputed AS (
    SELECT quote_id, count(*) FILTER (family = 'history') AS archive_surplus,
           count(*) FILTER (family = 'feed') AS feed_surplus
    FROM surplus
    GROUP BY ALL
), quotes AS (
    SELECT quote_id, min(observation_date) AS observation_date, count(*) FILTER (family = 'history') AS archive_rows,
           count(*) FILTER (family = 'feed') AS feed_rows
    FROM ({ALL_QUOTES})
    GROUP BY ALL
), one_sided AS (
    (SELECT * EXCLUDE (loaded_at) FROM fare_history EXCEPT SELECT * EXCLUDE (loaded_at) FROM fare_feed)
    UNION ALL
    (SELECT * EXCLUDE (loaded_at) FROM fare_feed EXCEPT SELECT * EXCLUDE (loaded_at) FROM fare_history)
)
SELECT quote_id, observation_date,
       CASE WHEN archive_rows = 0 THEN 'feed_only' WHEN feed_rows = 0 THEN 'archive_only'
            WHEN quote_id IN (SELECT quote_id FROM one_sided) THEN 'content' ELSE 'deliveries' END AS kind,
       archive_rows, feed_rows, archive_surplus, feed_surplus
FROM disputed JOIN quotes USING (quote_id)
"""

RECONCILE_FROM_LEDGERS = RECONCILE_FARE_TABLES
