-- Each ring of each boundary feature. Ring 1 of a polygon is its outer one.
WITH files AS (
    SELECT layer_name, json_extract(geojson, '$.features[*]') AS features FROM boundary_files
), features AS (
    SELECT layer_name, (generate_subscripts(features, 1) - 1)::INT AS feature_no, unnest(features) AS f FROM files
), shapes AS (
    SELECT layer_name, feature_no, f ->> '$.properties.shapeName' AS region_name,
           f ->> '$.properties.shapeISO' AS region_code, f ->> '$.geometry.type' AS geometry_type,
           if(geometry_type = 'Polygon', '[' || (f ->> '$.geometry.coordinates') || ']',
              f ->> '$.geometry.coordinates')::JSON::DOUBLE[][][][] AS polygons
    FROM features
), polygons AS (
    SELECT * EXCLUDE (polygons), generate_subscripts(polygons, 1) AS polygon_no, unnest(polygons) AS rings FROM shapes
)
SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM polygons
