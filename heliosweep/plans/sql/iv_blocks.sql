-- uses: block_texts
WITH found AS (
    SELECT *,
        list_transform(
            [('Voc', 'Volt'), ('Jsc', 'mA'), ('FF', '%'), ('eta', '%'), ('V_MPP', 'Volt'), ('J_MPP', 'mA')],
            lambda line: regexp_extract(block, line[1] || '\s*=\s*([0-9.eE+-]+)\s*' || line[2], 1)) AS tokens,
        CASE WHEN tokens[1] = '' THEN 'no_voc'
             WHEN [t FOR t IN tokens IF t <> '' AND isfinite(try_cast(t AS DOUBLE)) IS NOT TRUE] <> [] THEN 'bad_number'
             ELSE 'accepted' END AS status
    FROM block_texts
), judged AS (
    SELECT *, CASE WHEN status = 'accepted' THEN [try_cast(t AS DOUBLE) FOR t IN tokens] END AS metrics FROM found
)
SELECT file_id, block_no,
    coalesce(try_cast(regexp_extract(block, 'step\s+(\d+)\s+of', 1) AS BIGINT), -1) AS step, status,
    metrics[1] AS voc_v, metrics[2] AS jsc_ma, metrics[3] AS ff_pct,
    metrics[4] AS pce_pct, metrics[5] AS vmpp_v, metrics[6] AS jmpp_ma
FROM judged
