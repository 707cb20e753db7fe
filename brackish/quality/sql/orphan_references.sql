WITH relationships (child_table, parent_table) AS (
    VALUES ('station', 'waterbody'), ('location', 'station'), ('lease', 'station'), ('deployment', 'location'),
        ('deployment', 'mooring'), ('sensor', 'model'), ('measurement', 'deployment'), ('measurement', 'sensor'),
        ('measurement', 'variable'), ('measurement', 'unit'), ('measurement', 'depth'), ('indicant', 'location'),
        ('indicant', 'unit'), ('alert', 'location'), ('alert', 'unit')
), parents AS (
    SELECT DISTINCT true AS known,
        unnest([
            'waterbody', 'station', 'location', 'deployment', 'mooring', 'model', 'sensor', 'variable', 'unit', 'depth'
        ])
            AS parent_table,
        unnest([
            [wb_name], [wb_name, st_name], [wb_name, st_name, lc_latitude::TEXT, lc_longitude::TEXT],
            [
                wb_name, st_name, lc_latitude::TEXT, lc_longitude::TEXT, mo_type,
                dpl_start_date::TEXT, dpl_end_date::TEXT
            ],
            [mo_type], [m_name], [sns_id::TEXT], [var_name], [u_name], [dpt_value_mt::TEXT]
        ]) AS parent
    FROM {{sound_rows}}
), children AS (
    WITH readings AS MATERIALIZED {{load_reading_files}} FROM {{parent_references}}
)
SELECT child_table, parent_table, count(parent) AS n_children, count(parent) - count(known) AS n_orphans
FROM relationships
LEFT JOIN children USING (child_table, parent_table)
LEFT JOIN parents USING (parent_table, parent)
GROUP BY ALL
