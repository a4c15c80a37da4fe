-- uses: iv_blocks
WITH counted AS (
    SELECT file_id, file_path, content IS NULL AS is_absent,
        max(try_cast(regexp_extract(block, 'step\s+\d+\s+of\s+(\d+)', 1) AS BIGINT)) FILTER (block_no = 1)
            AS declared_steps,
        count(block_no) AS n_blocks,
        count(*) FILTER (status = 'accepted') AS n_accepted,
        count(*) FILTER (pce_pct < 0) AS n_negative,
        count(*) FILTER (pce_pct > 33) AS n_above_33
    FROM iv_files LEFT JOIN (FROM block_texts JOIN iv_blocks USING (file_id, block_no)) USING (file_id)
    GROUP BY ALL
)
SELECT file_id,
    CASE WHEN file_path NOT LIKE '%.iv' THEN 'other_type' WHEN is_absent THEN 'absent'
         WHEN n_accepted = 0 THEN 'no_data' ELSE 'ok' END AS status,
    declared_steps, n_blocks, n_accepted, n_negative, n_above_33, (declared_steps = n_blocks) IS TRUE AS is_complete
FROM counted
