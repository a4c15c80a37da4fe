-- uses: parameters
WITH axis AS (
    SELECT plan_id, generate_subscripts(axes, 1) AS place, unnest(axes, recursive := true) FROM sweep_plans
), usable AS (
    SELECT plan_id, product(n_points)::BIGINT AS n_steps
    FROM axis LEFT JOIN parameters USING (param_name)
    GROUP BY plan_id
    HAVING count(DISTINCT param_no) = count(*) AND count(*) = count(*) FILTER (
        isfinite(min_value) AND isfinite(max_value) AND n_points >= 1
        AND (spacing = 'linear' OR spacing = 'log' AND min_value > 0 AND max_value > 0))
), strided AS (
    SELECT *, coalesce(product(n_points) OVER (
        PARTITION BY plan_id ORDER BY place ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1)::BIGINT AS stride
    FROM axis JOIN usable USING (plan_id)
), setting AS (
    SELECT plan_id, step, param_name,
        ((step - 1) // stride % n_points) / greatest(n_points - 1, 1) AS share,
        CASE spacing WHEN 'linear' THEN min_value + share * (max_value - min_value)
             ELSE min_value * pow(max_value / min_value, share) END AS value
    FROM (SELECT *, unnest(range(1, n_steps + 1)) AS step FROM strided)
), grid AS (
    SELECT plan_id, step, map(list(param_name), list(value)) AS value_of FROM setting GROUP BY plan_id, step
)
SELECT plan_id, step, study_id, source_file,
    value_of['absorber_thickness_um'] AS absorber_thickness_um,
    value_of['absorber_shallow_acceptor_density_1percm3'] AS absorber_shallow_acceptor_density_1percm3,
    value_of['buffer_thickness_um'] AS buffer_thickness_um,
    value_of['buffer_shallow_donor_density_1percm3'] AS buffer_shallow_donor_density_1percm3,
    value_of['absorber_bandgap_ev'] AS absorber_bandgap_ev,
    value_of['absorber_defect_density_1percm3'] AS absorber_defect_density_1percm3,
    value_of['htl_thickness_um'] AS htl_thickness_um
FROM grid JOIN sweep_plans USING (plan_id)
