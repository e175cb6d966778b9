-- The dtc_ columns that are set on each hospital day. A class without letters or digits is named just dtc.
WITH exposures AS (SELECT DISTINCT adms_id, date, drug_class FROM ($doses_by_pooled_class)),
class_names AS (SELECT DISTINCT 'dtc' AS prefix, drug_class AS class_name FROM exposures),
prefixed AS (SELECT * FROM ($unique_column_names) WHERE starts_with(column_name, 'dtc_'))
SELECT adms_id, date, (SELECT count(*) FROM prefixed)::INT AS class_columns, count(column_name)::INT AS classes_given,
       coalesce(string_agg(column_name, ',' ORDER BY column_name), '') AS columns_set
FROM exposures
LEFT JOIN prefixed ON class_name = drug_class
GROUP BY adms_id, date
