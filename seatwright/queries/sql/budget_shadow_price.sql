-- The lowest whole price at which the cells' picks fit the tight budget, by bisection.
-- uses: admission_options, select_unconstrained
WITH RECURSIVE tight AS (
    SELECT (coalesce(sum(2 * cost - extra_cost), 0) // 2)::BIGINT AS budget FROM select_unconstrained
), bisection (low, high) AS (
    SELECT 0::HUGEINT, coalesce(max(score) - min(score), 0)::HUGEINT FROM admission_options
    UNION ALL
    SELECT CASE WHEN sum(cost) <= budget THEN low ELSE (low + high) // 2 + 1 END,
           CASE WHEN sum(cost) <= budget THEN (low + high) // 2 ELSE high END
    FROM (
        SELECT low, high, arg_max(cost, (score::HUGEINT - (low + high) // 2 * cost, -cost)) AS cost
        FROM bisection, admission_options WHERE low < high GROUP BY low, high, escola_id, serie_id
    ), tight
    GROUP BY low, high, budget
), found AS (
    SELECT min(high)::BIGINT AS price FROM bisection
), picks AS (
    SELECT admission_options.* FROM admission_options, found
    QUALIFY row_number() OVER (
        PARTITION BY escola_id, serie_id ORDER BY score::HUGEINT - price::HUGEINT * cost DESC, cost, admitted DESC) = 1
), totals AS (
    SELECT coalesce(sum(admitted), 0)::BIGINT AS admitted, coalesce(sum(classes), 0)::BIGINT AS classes,
           coalesce(sum(cost), 0)::BIGINT AS cost, coalesce(sum(score), 0)::DECIMAL(38, 0) AS score
    FROM picks
)
SELECT budget, price, totals.*, (score::HUGEINT + price::HUGEINT * (budget - cost))::DECIMAL(38, 0) AS upper_bound
FROM tight, found, totals
