WITH w AS (SELECT DISTINCT ON (model_id, name) * FROM model_weights),
p AS (SELECT model_id, count(*)::INTEGER AS n_tensors, sum(len("values"))::BIGINT AS n_values,
  any_value(shape) FILTER (WHERE name = 'input_projection.weight') AS ip, any_value(shape) FILTER (WHERE name = 'fc3.weight') AS fc3,
  count(*) FILTER (WHERE name LIKE 'gru.weight_ih_l%')::INTEGER AS num_layers,
  bool_or(name = 'ln1.weight') AS ln, bool_or(name = 'bn1.weight') AS bn,
  bool_and(len("values") = coalesce(list_product(shape), 1)) AS shapes_ok FROM w GROUP BY model_id)
SELECT b.model_id, CASE WHEN ln THEN 'layer' WHEN bn THEN 'batch' ELSE 'none' END AS norm_type, ip[1] AS hidden_size, ip[2] AS input_width,
  coalesce(num_layers, 0) AS num_layers, fc3[1] AS num_classes, coalesce(n_tensors, 0) AS n_tensors, coalesce(n_values, 0) AS n_values,
  len(feature_names)::INTEGER AS n_features, coalesce(ip[2] = len(feature_names), false) AS width_ok,
  coalesce(input_size = ip[2], false) AS stored_size_ok, coalesce(shapes_ok, false) AS shapes_ok
FROM model_bundles b LEFT JOIN p USING (model_id)
