-- uses: csv_records
WITH cells AS (
    SELECT export_id, study_id, row_no, generate_subscripts(header, 1) AS place,
        lower(unnest(header)) AS name, unnest(fields) AS field
    FROM csv_records JOIN (SELECT export_id, fields AS header FROM csv_records WHERE row_no = 0) USING (export_id)
    WHERE row_no > 0 AND len(fields) = len(header)
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(field AS DOUBLE)) THEN field::DOUBLE END AS number
    FROM cells QUALIFY place = min(place) OVER (PARTITION BY export_id, name)
)
SELECT export_id, row_no, study_id,
    max(nullif(field, '')) FILTER (name = 'source_file') AS source_file,
    max(try_cast(field AS BIGINT)) FILTER (name = 'step' AND regexp_full_match(field, '[+-]?\d+')) AS step,
    max(number) FILTER (name = 'absorber_thickness_um') AS absorber_thickness_um,
    max(number) FILTER (name = 'absorber_shallow_acceptor_density_1percm3')
        AS absorber_shallow_acceptor_density_1percm3,
    max(number) FILTER (name = 'buffer_thickness_um') AS buffer_thickness_um,
    max(number) FILTER (name = 'buffer_shallow_donor_density_1percm3') AS buffer_shallow_donor_density_1percm3,
    max(number) FILTER (name = 'absorber_bandgap_ev') AS absorber_bandgap_ev,
    max(number) FILTER (name = 'absorber_defect_density_1percm3') AS absorber_defect_density_1percm3,
    max(number) FILTER (name = 'htl_thickness_um') AS htl_thickness_um,
    max(number) FILTER (name = 'voc_v') AS voc_v,
    max(number) FILTER (name = 'jsc_ma') AS jsc_ma,
    max(number) FILTER (name = 'ff_pct') AS ff_pct,
    max(number) FILTER (name = 'pce_pct') AS pce_pct,
    max(number) FILTER (name = 'vmpp_v') AS vmpp_v,
    max(number) FILTER (name = 'jmpp_ma') AS jmpp_ma,
    bool_or(lower(field) = 'true') FILTER (name = 'simulation_failed' AND lower(field) IN ('true', 'false'))
        AS simulation_failed
FROM typed GROUP BY export_id, row_no, study_id
