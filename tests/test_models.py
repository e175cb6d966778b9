"""Validate fitted models against row-level NumPy fits, and estimates against held-out or exact values."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import (
    at,
    run_reference_sql,
    create_input_df,
    frame,
    collect_sorted_rows,
    create_duckdb_connection,
)
from wardlens import Study, StudySettings
from wardlens.activity.beds import STAY_QUANTILES, estimate_stay_quantiles
from wardlens.catalog import JOBS
from wardlens.datasets.admissions import select_admission_details
from wardlens.definitions import has_sql_definition
from wardlens.models import (
    dose_change,
    drug_names,
    drug_profiles,
    matching,
    poisson,
    stay_length,
    trends,
    weighting,
)
from wardlens.models.logistic import fit_logistic
from wardlens.models.poisson import estimate_period_rate_ratio
from wardlens.prescribing.usage import approx_distinct_patients
from wardlens.sources.schemas import (
    ADMISSIONS,
    DEMOGRAPHICS,
    LEGACY_ADMISSIONS,
    ORDERS,
    THERAPEUTIC_CLASS,
)
from wardlens.sources.scratch import materialize

SETTINGS = StudySettings()


@pytest.fixture(scope="module")
def studies(spark, sample_dir, awkward_dir) -> dict[str, Study]:
    studies = {"sample": Study(spark, sample_dir), "awkward": Study(spark, awkward_dir)}
    for study in studies.values():
        study.use_saved("study_cohort", materialize(study.study_cohort))
    return studies


@pytest.fixture(params=["sample", "awkward"])
def study(request, studies) -> Study:
    return studies[request.param]


@pytest.fixture
def sample(studies) -> Study:
    return studies["sample"]


def to_pandas(df, index=None) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(index).sort_index() if index else pdf


def collect_cohort(study) -> pd.DataFrame:
    stays = to_pandas(study.study_cohort, "adms_id").fillna(
        dict.fromkeys(weighting.PROPENSITY_CATEGORIES, "(null)")
    )
    return stays.assign(age_band=np.digitize(stays.age_years, [1, 5, 12]))


@pytest.mark.parametrize(
    "job",
    [
        name
        for name in JOBS
        if not has_sql_definition(name) and name != "ingest_csv_extracts"
    ],
)
def test_job_handles_empty_input(spark, empty_dir, job):
    result = JOBS[job](spark, empty_dir).collect()
    if job == "approx_distinct_patients":
        assert list(map(tuple, result)) == [(None, None, 0, 0)]
    else:
        assert not result or {row.expected for row in result} == {0}


def test_raking_weights_match_row_level_reference(study):
    stays = collect_cohort(study)
    before = stays[~stays.covid]
    after = stays[stays.covid]
    weights = pd.Series(1.0, before.index)
    for _ in range(200):
        previous_weights = weights
        for name in weighting.RAKING_VARIABLES:
            totals = weights.groupby(before[name]).transform("sum")
            weights = weights * (
                before[name].map(after[name].value_counts()).fillna(0) / totals
            ).where(totals > 0, 1)
        if (weights - previous_weights).abs().max() <= 1e-10:
            break
    raked = to_pandas(weighting.case_mix_raking(study.study_cohort), "adms_id")
    assert list(raked.weight) == approx(list(weights), abs=1e-9)


def test_propensity_scores_match_dense_fit(study):
    stays = collect_cohort(study)
    design = np.c_[
        np.ones(len(stays)),
        stays.age_years / 10,
        pd.get_dummies(stays[weighting.PROPENSITY_CATEGORIES]),
    ]
    ridge = np.diag(np.arange(design.shape[1]) > 0).astype(float)
    coefs = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * probs * (1 - probs) @ design + ridge
        coefs -= np.linalg.solve(
            hessian, design.T @ (probs - stays.covid.to_numpy()) + ridge @ coefs
        )
    scores = to_pandas(weighting.propensity_scores(study.study_cohort), "adms_id")
    assert scores.propensity.to_numpy() == approx(probs, abs=1e-9)
    weight_before, weight_after = scores.groupby("covid").overlap_weight.sum()
    assert weight_before == approx(weight_after, rel=1e-9)


def test_single_period_yields_null_propensity_and_no_matches(sample):
    scored = weighting.with_propensity(sample.study_cohort.where("covid"))
    assert collect_sorted_rows(scored.select("propensity").distinct()) == [(None,)]
    assert collect_sorted_rows(
        matching.compare_matched_stays(scored).select("pairs", "difference").distinct()
    ) == [(0, None)]


@pytest.mark.usefixtures("splitting")
def test_matching_is_one_to_one_within_caliper_and_deterministic(study):
    scored = materialize(weighting.with_propensity(study.study_cohort))
    stays = to_pandas(scored, "adms_id")
    matches = to_pandas(matching.match_stays(scored), "adms_id_after")
    assert list(matches.index) == list(stays.index[stays.covid])
    pairs = matches.dropna()
    before = stays.loc[pairs.adms_id_before]
    after = stays.loc[pairs.index]
    assert before.index.is_unique and after.index.is_unique and len(pairs) > 0
    assert (
        after.covid.all()
        and not before.covid.any()
        and list(before.patient_class) == list(after.patient_class)
    )
    logits = np.log(stays.propensity / (1 - stays.propensity))
    assert (
        np.abs(logits[before.index].to_numpy() - logits[after.index].to_numpy()).max()
        < 0.2 * logits.std()
    )
    assert to_pandas(
        matching.match_stays(scored.repartition(5)), "adms_id_after"
    ).equals(matches)

    lengths = to_pandas(
        matching.compare_matched_stays(scored).where("variable = 'hosp_days_adms'"),
        "patient_class",
    )
    for column, period_stays in (("mean_before", before), ("mean_after", after)):
        assert list(lengths[column]) == approx(
            list(period_stays.groupby("patient_class").hosp_days_adms.mean())
        )


def test_matching_removes_case_mix_confounding(sample):
    oncology_indicator = F.col("tfc_name").eqNullSafe("Oncology").cast("long")
    confounded = sample.study_cohort.withColumn("total_drugs_admin", oncology_indicator)
    comparison = to_pandas(
        matching.compare_matched_stays(weighting.with_propensity(confounded))
    )
    balance = comparison[comparison.role == "balance"]
    assert comparison.share_matched.min() > 0.85 and balance.balanced.mean() > 0.85
    assert (
        balance.std_difference.abs().mean()
        < balance.std_difference_unmatched.abs().mean()
    )
    for variable in ("propensity", "total_drugs_admin"):
        stats = comparison[comparison.variable == variable]
        assert (
            stats.std_difference.abs().max()
            < 0.1
            < stats.std_difference_unmatched.abs().max()
        )


def test_adjusted_ratio_matches_iterative_proportional_fitting(study):
    actual = to_pandas(
        dose_change.adjusted_rate_ratios(study.study_cohort), "patient_class"
    )
    for patient_class, stays in (
        collect_cohort(study).query("total_drugs_admin >= 0").groupby("patient_class")
    ):
        doses = stays.total_drugs_admin.to_numpy()
        fitted = stays.hosp_days_adms.to_numpy(float)
        ratio = 1.0
        factor_codes = [
            pd.factorize(stays[name], sort=True)[0]
            for name in ("tfc_name", "age_band", "covid")
        ]
        crude_rates = np.bincount(factor_codes[-1], doses) / np.bincount(
            factor_codes[-1], fitted
        )
        for _ in range(500):
            for codes in factor_codes:
                scale = np.bincount(codes, doses) / np.maximum(
                    np.bincount(codes, fitted), 1e-300
                )
                fitted = fitted * scale[codes]
            ratio *= scale[1] / scale[0]
        assert tuple(actual.loc[patient_class]) == approx(
            (len(stays), crude_rates[1] / crude_rates[0], ratio), rel=1e-8
        )


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        pytest.param(
            [("a", 0, 10, 5, 30, 5), (None, 1, 0, 9, 0, 2)],
            3.0,
            id="a level without doses is ignored",
        ),
        pytest.param([("a", 0, 10, 5, 0, 5)], None, id="no doses in one period"),
        pytest.param(
            [("a", 0, 10, 5, 0, 0), ("b", 0, 0, 0, 7, 5)],
            None,
            id="period is confounded with specialty",
        ),
        pytest.param(
            [("a", 0, 10, 5, 0, 0), ("b", 0, 0, 4, 7, 5)],
            None,
            id="the best ratio is infinite",
        ),
        pytest.param(
            [("a", 0, 4, 5, 0, 5), ("b", 0, 0, 5, 8, 5)],
            2.0,
            id="empty cells pull both ways",
        ),
        pytest.param(
            [("a", 0, 4, 5, 20, 5), ("a", 1, 0, 5, 0, 9), ("b", 1, 3, 5, 0, 0)],
            5.0,
            id="only an age factor is extreme",
        ),
    ],
)
def test_adjusted_ratio_on_sparse_tables(cells, expected):
    columns = (
        "tfc_name age_band doses_before days_before doses_after days_after".split()
    )
    assert estimate_period_rate_ratio(pd.DataFrame(cells, columns=columns)) == (
        expected and approx(expected, rel=1e-8)
    )


def test_bootstrap_matches_patient_level_resampling(sample):
    actual = to_pandas(
        dose_change.bootstrap_change(sample.study_cohort), "patient_class"
    )
    assert to_pandas(
        dose_change.bootstrap_change(sample.study_cohort.repartition(3)),
        "patient_class",
    ).equals(actual)
    for patient_class, stays in collect_cohort(sample).groupby("patient_class"):
        totals = stays.pivot_table(
            ["hosp_days_adms", "total_drugs_admin"],
            "project_id",
            "covid",
            "sum",
            fill_value=0,
        )
        patients = totals.to_numpy()
        draws = np.random.default_rng(0).multinomial(
            len(patients), [1 / len(patients)] * len(patients), 10_000
        )
        days_before, days_after, doses_before, doses_after = (
            np.r_[[np.ones(len(patients))], draws] @ patients
        ).T
        changes = doses_after / days_after / (doses_before / days_before) - 1
        ci_low, ci_high = np.percentile(changes[1:], [2.5, 97.5])
        row = actual.loc[patient_class]
        assert (row.patients, row.relative_change) == approx(
            (len(patients), changes[0])
        )
        assert (row.ci_low, row.ci_high) == approx(
            (ci_low, ci_high), abs=0.15 * (ci_high - ci_low)
        )


def test_bootstrap_on_degenerate_classes(spark):
    doses = {
        "always doubles": (2, 4),
        "no earlier doses": (0, 3),
        "only later": (None, 3),
    }
    stays = [
        (name, patient, bool(period), count * (patient + 1), patient + 1)
        for name, counts in doses.items()
        for period, count in enumerate(counts)
        for patient in range(5)
        if count is not None
    ]
    schema = "patient_class string, project_id long, covid boolean, total_drugs_admin long, hosp_days_adms int"
    assert collect_sorted_rows(
        dose_change.bootstrap_change(frame(spark, schema, stays * 2))
    ) == [
        ("always doubles", 5, 1.0, 1.0, 1.0),
        ("no earlier doses", 5, None, None, None),
        ("only later", 5, None, None, None),
    ]


def test_forecast_reproduces_weekly_seasonality(spark):
    mondays = [at("2019-04-29 09:00") + timedelta(weeks=week) for week in range(47)]
    stays = [
        {"project_id": n, "start_datetime": start, "end_datetime": start}
        for start in mondays
        for n in (1, 2)
    ]
    ignored = [
        stays[0],
        {**stays[0], "project_id": None},
        {**stays[0], "end_datetime": at("2019-01-01")},
    ]
    admissions = create_input_df(spark, ADMISSIONS, stays + ignored)
    legacy = create_input_df(spark, LEGACY_ADMISSIONS, [])
    for row in trends.forecast_admissions(admissions, legacy, SETTINGS).collect():
        baseline = 2 * (row.patient_class == "Day Case" and row.date.weekday() == 0)
        assert (row.expected, row.shortfall) == (
            baseline,
            baseline * (row.date >= SETTINGS.cutoff),
        )


def test_forecast_is_accurate_on_holdout_without_leakage(sample, sample_dir):
    admissions = sample.extracts.admissions
    legacy = sample.extracts.legacy_admissions
    keys = ["patient_class", "date"]
    forecast = to_pandas(trends.forecast_admissions(admissions, legacy, SETTINGS), keys)
    train_only = to_pandas(
        trends.forecast_admissions(
            admissions.where("start_datetime < '2020-01-20'"), legacy, SETTINGS
        ),
        keys,
    )
    assert (
        list(train_only.expected) == approx(list(forecast.expected))
        and forecast.expected.min() >= 0
    )

    stays = run_reference_sql("comparable_stays", sample_dir).to_pandas()
    dates = pd.date_range("2019-04-23", "2020-09-05")
    for patient_class, class_stays in stays.groupby("patient_class"):
        daily = (
            pd.to_datetime(class_stays.start_date)
            .value_counts()
            .reindex(dates, fill_value=0)
        )
        training = daily[:"2020-01-19"]
        holdout = daily["2020-01-20":"2020-03-15"]
        weekday_baseline = (
            training.groupby(training.index.weekday)
            .mean()[holdout.index.weekday]
            .to_numpy()
        )
        assert list(forecast.loc[patient_class].observed) == list(daily["2020-01-20":])
        mae = forecast.loc[patient_class].shortfall[: date(2020, 3, 15)].abs().mean()
        assert mae <= 1.1 * np.abs(weekday_baseline - holdout).mean()


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_long_stay_risk_outperforms_booked_class_baseline_without_leakage(sample):
    stays = sample.stays.join(
        select_admission_details(sample.extracts.admissions), "adms_id"
    )
    scored = to_pandas(
        stay_length.long_stay_risk(stays, sample.demographics, SETTINGS), "adms_id"
    )
    labeled = to_pandas(stays, "adms_id").assign(
        long=lambda pdf: pdf.hosp_days_adms > 7
    )
    training = labeled[
        (labeled.start_date < SETTINGS.cutoff) & labeled.original_end_date.notna()
    ]
    class_rates = labeled.patient_class_booked.map(
        training.groupby("patient_class_booked").long.mean()
    )
    labels = scored.long_stay.dropna().astype(bool)
    baseline_auc = compute_auc(
        class_rates.fillna(training.long.mean())[labels.index], labels
    )
    assert compute_auc(scored.risk[labels.index], labels) > baseline_auc + 0.02
    assert (
        scored.risk.between(0, 1).all()
        and len(scored) == (labeled.start_date >= SETTINGS.cutoff).sum()
    )

    altered_days = F.when(F.col("start_date") >= SETTINGS.cutoff, 99).otherwise(
        F.col("hosp_days_adms")
    )
    rescored = stay_length.long_stay_risk(
        stays.withColumn("hosp_days_adms", altered_days), sample.demographics, SETTINGS
    )
    assert list(to_pandas(rescored, "adms_id").risk) == approx(list(scored.risk))


def test_risk_handles_nulls_unseen_categories_and_open_stays(spark):
    train_rows = [
        ("2020-01-01", "2020-02-01", days, booked)
        for days, booked in [(9, "major"), (1, None)] * 40
    ]
    test_rows = [
        ("2020-04-01", None, 8, "major"),
        ("2020-04-01", None, 7, "new"),
        ("2020-04-01", "2020-04-07", 7, None),
    ]
    schema = "adms_id long, start_date date, original_end_date date, hosp_days_adms int, patient_class_booked string"
    null_fields = ", project_id long, admission_type string, admission_source string, tfc_name string"
    stays = frame(
        spark,
        schema + null_fields,
        [(n, *stay) for n, stay in enumerate(train_rows + test_rows)],
    )
    scored = collect_sorted_rows(
        stay_length.long_stay_risk(
            stays, create_input_df(spark, DEMOGRAPHICS, []), SETTINGS
        )
    )
    _, labels, (major_risk, unseen_risk, null_risk) = zip(*scored)
    assert labels == (True, None, False)
    assert null_risk < 0.3 and unseen_risk == approx(0.5) and major_risk > 0.7


def test_risk_defaults_to_half_without_training_data(spark, awkward_dir):
    scored = JOBS["long_stay_risk"](
        spark, awkward_dir, StudySettings(cutoff=date(2000, 1, 3))
    )
    assert collect_sorted_rows(scored.select("risk").distinct()) == [(0.5,)]


def test_drug_classifier_outperforms_majority_baseline_on_held_out_names(sample):
    predictions = to_pandas(
        drug_names.drug_class_from_name(sample.extracts.orders), "name_key"
    )
    labeled = predictions.dropna(subset="known_class")
    baseline_accuracy = labeled.known_class.value_counts(normalize=True).max()
    assert (
        labeled.predicted_class == labeled.known_class
    ).mean() > baseline_accuracy + 0.4
    assert set(predictions.predicted_class) <= set(labeled.known_class)
    assert (
        predictions.n_orders.sum()
        == sample.extracts.orders.where("drug_name IS NOT NULL").count()
    )


def test_drug_class_prediction_excludes_own_label(spark):
    def classify(*orders):
        rows = [
            {"drug_name": name, THERAPEUTIC_CLASS: drug_class}
            for name, drug_class in orders
        ]
        return collect_sorted_rows(
            drug_names.drug_class_from_name(create_input_df(spark, ORDERS, rows))
        )

    spellings = [
        (" abamir 5 µg", "Skin"),
        ("ABAMIR 5 µG ", "Blood"),
        ("ABAMIR 5 µG", None),
    ]
    single_name_result = classify(*spellings, ("", None), (None, "Eye"))
    assert single_name_result == [
        ("", 1, None, "Blood", "Blood"),
        ("ABAMIR 5 µG", 3, "Blood", None, "Blood"),
    ]
    similar_names_result = classify(
        ("ABAMIR", "Skin"),
        ("OBAMIR", "Blood"),
        ("UBAMIR", "Blood"),
        ("EBAMIR", "Blood"),
    )
    assert similar_names_result[0] == ("ABAMIR", 1, "Skin", "Blood", "Skin")


def test_clusters_are_compact_converged_and_deterministic(study):
    profiles = drug_profiles.build_drug_profiles(study.stay_doses, SETTINGS)
    actual = to_pandas(drug_profiles.cluster_profiles(profiles), "adms_id")
    assert to_pandas(
        drug_profiles.cluster_profiles(profiles.repartition(5)), "adms_id"
    ).equals(actual)

    doses = run_reference_sql(
        "admission_administrations", study.extracts.folder.path
    ).to_pandas()
    doses = doses.dropna(subset="start_datetime_meds_given")
    shares = pd.crosstab(
        doses.adms_id,
        doses[THERAPEUTIC_CLASS].fillna("Other/missing"),
        normalize="index",
    )
    centroids = shares.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy()[None], axis=2
    )
    assert list(centroids.index) == list(range(len(centroids))) and len(centroids) <= 8
    assert list(actual.doses) == list(doses.groupby("adms_id").size())
    assert actual.distance.to_numpy() == approx(
        distances[np.arange(len(actual)), actual.cluster], abs=1e-7
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.97

    top_class = shares.idxmax(axis=1)
    baseline_clusters = top_class.where(
        top_class.isin(top_class.value_counts().sort_index().nlargest(7).index), ""
    )
    baseline_inertia = (
        ((shares - shares.groupby(baseline_clusters).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (actual.distance**2).sum() <= baseline_inertia * (1 + 1e-9)


def test_approx_quantiles_are_within_rank_error(study):
    exact = create_duckdb_connection(study.extracts.folder.path).sql(
        "SELECT hospital_service, start_datetime >= '2020-03-23', "
        "list_sort(list((epoch_us(end_datetime) - epoch_us(start_datetime)) / 1e6)) "
        "FROM patient_hospital_admissions WHERE end_datetime >= start_datetime GROUP BY ALL"
    )
    hours = {
        (service, is_covid): np.array(seconds) / 3600
        for service, is_covid, seconds in exact.fetchall()
    }
    for row in estimate_stay_quantiles(
        study.extracts.admissions.repartition(4), SETTINGS, rank_error=0.01
    ).collect():
        values = hours.pop((row.hospital_service, row.period == "COVID-19"))
        assert row.n == len(values)
        for name, quantile in STAY_QUANTILES.items():
            low, high = np.clip(
                [
                    np.floor((quantile - 0.01) * row.n),
                    np.ceil((quantile + 0.01) * row.n + 1),
                ],
                1,
                row.n,
            )
            assert values[int(low) - 1] <= row[name] <= values[int(high) - 1]
    assert not hours


def test_approx_distinct_patients_is_accurate_and_ignores_duplicates(spark):
    doses = spark.range(200_000).select(
        F.when(F.col("id") % 50 > 0, F.col("id") % 90_001).alias("project_id"),
        F.floor(F.log2(F.col("id") % 1000)).cast("string").alias("drug_code"),
        F.make_date(F.lit(2020), F.col("id") % 3 + 1, F.lit(9))
        .cast("timestamp_ntz")
        .alias("start_datetime"),
    )
    estimates = collect_sorted_rows(approx_distinct_patients(doses))
    groups = doses.dropna().cube("drug_code", "start_datetime")
    exact = collect_sorted_rows(
        groups.agg(F.count("*"), F.count_distinct("project_id"))
    )
    assert [row[2] for row in estimates] == [row[2] for row in exact]
    assert [row[3] for row in estimates] == approx([row[3] for row in exact], rel=0.04)
    with_duplicates = collect_sorted_rows(
        approx_distinct_patients(doses.union(doses).repartition(7))
    )
    assert [row[3] for row in with_duplicates] == [row[3] for row in estimates]


def test_matching_retains_unmatched_covid_stays(spark):
    stays = [
        (1, "Day Case", False, 0.2),
        (2, "Day Case", True, 0.2),
        (3, "Day Case", True, 0.9),
    ]
    scored = frame(
        spark,
        "adms_id long, patient_class string, covid boolean, propensity double",
        stays,
    )
    assert collect_sorted_rows(
        matching.match_stays(scored), "adms_id_after", "adms_id_before"
    ) == [(2, 1), (3, None)]


def test_high_cardinality_logistic_fit_matches_coordinate_descent(spark):
    level = F.col("id") % 5000
    is_event = F.pmod(F.hash("id"), F.lit(100)) < level % 7 * 10 + F.col("id") % 3 * 10
    df = spark.range(40_000).select(
        "id", level.alias("many"), (F.col("id") % 3).alias("few"), is_event.alias("y")
    )
    fitted = to_pandas(
        df.withColumn(
            "chance", fit_logistic(df, "y", [], ["many", "few"]).probability()
        ),
        "id",
    )

    # The penalty is minimized when each column's coefficients have mean 0, so the intercept absorbs their mean.
    logits = np.zeros(len(fitted))
    coefs = {"many": np.zeros(5000), "few": np.zeros(3)}
    for name in list(coefs) * 100:
        codes = fitted[name].to_numpy()
        probs = 1 / (1 + np.exp(-logits))
        step = (np.bincount(codes, fitted.y - probs) - coefs[name]) / (
            np.bincount(codes, probs * (1 - probs)) + 1
        )
        logits, coefs[name] = logits + step[codes], coefs[name] + step - step.mean()
    assert fitted.chance.to_numpy() == approx(1 / (1 + np.exp(-logits)), abs=1e-8)


def test_rare_category_affects_predicted_risk(spark):
    row_id = F.col("id")
    stays = spark.range(40_002).select(
        row_id.alias("adms_id"),
        row_id.alias("project_id"),
        F.when(row_id < 40_000, date(2020, 1, 1))
        .otherwise(date(2020, 4, 1))
        .alias("start_date"),
        F.lit(date(2020, 5, 1)).alias("original_end_date"),
        F.when(row_id % 10 == 0, 9).otherwise(1).alias("hosp_days_adms"),
        F.when(row_id % 1000 == 0, "rare")
        .otherwise("usual")
        .alias("patient_class_booked"),
        *(
            F.lit("same").alias(name)
            for name in ("admission_type", "admission_source", "tfc_name")
        ),
    )
    rare, common = collect_sorted_rows(
        stay_length.long_stay_risk(
            stays, create_input_df(spark, DEMOGRAPHICS, []), SETTINGS
        )
    )
    assert rare[2] > 0.4 and common[2] == approx(0.1, abs=0.01)


def test_rate_ratio_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(poisson, "MAX_STEPS", 1)
    columns = (
        "tfc_name age_band doses_before days_before doses_after days_after".split()
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        estimate_period_rate_ratio(
            pd.DataFrame([("a", 0, 10, 5, 90, 5)], columns=columns)
        )
