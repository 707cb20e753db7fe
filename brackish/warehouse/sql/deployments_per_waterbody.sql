SELECT wb_name, count(*) AS nr_deployments FROM {{deployments}} GROUP BY wb_name ORDER BY nr_deployments DESC
