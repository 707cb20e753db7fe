-- The members of the six dimensions that have no parent.
SELECT DISTINCT
    unnest(['waterbody', 'mooring', 'model', 'variable', 'unit', 'depth']) AS dimension,
    unnest([wb_name, mo_type, m_name, var_name, u_name, dpt_value_mt::VARCHAR]) AS label
FROM {{sound_rows}}
