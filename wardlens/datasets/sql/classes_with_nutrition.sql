-- A select list: the three drug classes, filled in where the name marks intravenous feeding.
coalesce(drug_therapeutic_class_name,
         CASE WHEN regexp_matches(drug_name, 'PN|PARENTERAL') THEN 'Parenteral nutrition' END
) AS drug_therapeutic_class_name,
coalesce(drug_pharmaceutical_class_name,
         CASE WHEN drug_name LIKE '%PN%' THEN 'Parenteral nutrition' END) AS drug_pharmaceutical_class_name,
coalesce(drug_pharmaceutical_subclass_name,
         CASE WHEN drug_name LIKE '%PN%' THEN 'Parenteral nutrition' END) AS drug_pharmaceutical_subclass_name
