WITH RECURSIVE sites AS (
    SELECT latitude, longitude, count(*) AS n_readings, row_number() OVER (ORDER BY latitude, longitude) AS site,
        radians(latitude) AS north, radians(longitude) AS east
    FROM {{hypoxic_readings}}
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY latitude, longitude
), links AS (
    SELECT a.site, b.site AS other
    FROM sites AS a
    JOIN sites AS b ON pow(sin((a.north - b.north) / 2), 2)
        + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2) <= pow(sin(2 / (2 * 6371)), 2)
), reached AS (
    SELECT site, site AS other FROM sites
    UNION
    SELECT reached.site, links.other FROM reached JOIN links ON reached.other = links.site
)
SELECT own.latitude, own.longitude, own.n_readings, corner.latitude AS zone_latitude,
    corner.longitude AS zone_longitude, zone_sites
FROM (SELECT site, min(other) AS first_site, count(*) AS zone_sites FROM reached GROUP BY site) AS zones
JOIN sites AS own ON own.site = zones.site
JOIN sites AS corner ON corner.site = first_site
