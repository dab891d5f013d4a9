unnest(regexp_extract_all('${feature_columns}', '\w+')) AS feature,
unnest(range(28))::INTEGER AS feature_no,
unnest([${feature_columns}]) AS value
