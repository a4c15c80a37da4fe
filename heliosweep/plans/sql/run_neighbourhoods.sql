-- uses: search_coordinates
WITH RECURSIVE near AS (
    SELECT own.run_id, own.study_id, own.pce_pct, other.run_id AS other_id, other.pce_pct AS other_pce,
        list_distance([own.c1, own.c2, own.c3, own.c4, own.c5, own.c6, own.c7],
                      [other.c1, other.c2, other.c3, other.c4, other.c5, other.c6, other.c7]) AS distance
    FROM search_coordinates own JOIN search_coordinates other
        ON own.study_id = other.study_id AND own.run_id <> other.run_id
), radii AS (
    SELECT run_id, list_max(min(distance, 5)) + 1e-9 AS radius FROM near GROUP BY run_id
), turns AS (
    SELECT run_id, study_id, pce_pct, 0::BIGINT AS neighbour_no,
        NULL::STRUCT(id BIGINT, distance DOUBLE, pce DOUBLE) AS chosen,
        list({id: other_id, distance: distance, pce: other_pce} ORDER BY other_id) AS rest
    FROM near JOIN radii USING (run_id) WHERE distance <= radius GROUP BY run_id, study_id, pce_pct
    UNION ALL
    SELECT run_id, study_id, pce_pct, neighbour_no + 1, winner, [run FOR run IN rest IF run.id <> winner.id]
    FROM (
        SELECT *, [run FOR run IN rest IF run.distance <= least + 1e-9][1] AS winner
        FROM (SELECT *, list_min([run.distance FOR run IN rest]) AS least FROM turns)
        WHERE neighbour_no < 5 AND len(rest) > 0
    )
)
SELECT run_id, neighbour_no, study_id, pce_pct, chosen.id AS neighbour_run_id, chosen.distance AS distance,
    chosen.pce - pce_pct AS pce_change, max(chosen.pce) OVER (PARTITION BY run_id) <= pce_pct AS is_peak
FROM turns WHERE neighbour_no > 0
