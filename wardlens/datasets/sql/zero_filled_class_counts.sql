-- Spreads class_counts (date, patient_class, drug_class, n) over all occupied dates and all drug classes.
SELECT d.date, d.patient_class, k.drug_class,
       CASE WHEN count(n) OVER (PARTITION BY d.date, d.patient_class) > 0 THEN coalesce(n, 0) END AS n,
       patient_days, d.date >= DATE '2020-03-23' AS covid
FROM ($daily_patient_days) d
JOIN (SELECT DISTINCT drug_class FROM class_counts) k ON true
LEFT JOIN class_counts c
    ON c.date = d.date AND c.patient_class IS NOT DISTINCT FROM d.patient_class
    AND c.drug_class IS NOT DISTINCT FROM k.drug_class
