WITH arrivals AS (
    SELECT waterbody, 'source' AS stage FROM readings
    UNION ALL SELECT waterbody, 'staged' FROM {{stage_readings}}
    UNION ALL SELECT wb_name, 'facts' FROM {{measured_rows}}
    UNION ALL SELECT wb_name, 'wide' FROM {{wide_readings}}
), counts AS (
    SELECT waterbody, count(*) FILTER (stage = 'source') AS n_source, count(*) FILTER (stage = 'staged') AS n_staged,
        count(*) FILTER (stage = 'facts') AS n_facts, count(*) FILTER (stage = 'wide') AS n_wide
    FROM arrivals
    GROUP BY waterbody
)
SELECT waterbody, n_source, n_source - n_staged AS n_quarantined, n_staged, n_staged - n_facts AS n_lost,
    n_facts, n_wide
FROM counts
