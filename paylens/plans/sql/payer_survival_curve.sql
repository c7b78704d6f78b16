-- Kaplan-Meier survival of payers by months since first payment.
WITH latest AS (
    SELECT *
    FROM game_payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
),
current_payments AS (
    SELECT *
    FROM latest
    WHERE user_id IS NOT NULL
      AND payment_date IS NOT NULL
      AND payment_date <= DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER)
),
act AS (SELECT DISTINCT user_id, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month FROM current_payments),
firsts AS (SELECT user_id, min(payment_month) AS first_month FROM act GROUP BY 1),
spans AS (
    SELECT user_id, date_diff('month', min(payment_month), max(payment_month)) + 1 AS t,
           max(payment_month) < (SELECT max(payment_month) FROM act) AS event
    FROM act GROUP BY 1
),
ts AS (SELECT unnest(range(1, (SELECT max(t) FROM spans) + 1)) AS months),
steps AS (
    SELECT ts.months,
           (SELECT count(*) FROM spans WHERE t >= ts.months) AS at_risk,
           (SELECT count(*) FROM spans WHERE t = ts.months AND event) AS churned,
           (SELECT count(*) FROM spans WHERE t = ts.months AND NOT event) AS censored
    FROM ts
)
SELECT CAST(months AS INTEGER) AS months, CAST(at_risk AS BIGINT) AS at_risk,
       CAST(churned AS BIGINT) AS churned, CAST(censored AS BIGINT) AS censored,
       product(1 - CAST(churned AS DOUBLE) / at_risk) OVER (ORDER BY months) AS survival
FROM steps
