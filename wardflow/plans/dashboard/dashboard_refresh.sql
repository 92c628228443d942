-- uses: dashboard_patients_load, cohort_kpis, cohort_characteristics, monitoring_hours_histogram
-- uses: patient_box_summaries, respiratory_kpis, vital_histograms, patient_rankings, patient_drilldown
-- uses: cohort_hourly_trend, completeness_report, quality_flag_counts, spo2_outlier_summary
-- uses: outcome_ttest, correlation_matrix, top_correlations
SELECT 'dashboard_patients_load' AS dataset, 'overview' AS module, count(*) AS row_count FROM dashboard_patients_load
UNION ALL SELECT 'cohort_kpis', 'overview', count(*) FROM cohort_kpis
UNION ALL SELECT 'cohort_characteristics', 'overview', count(*) FROM cohort_characteristics
UNION ALL SELECT 'monitoring_hours_histogram', 'overview', count(*) FROM monitoring_hours_histogram
UNION ALL SELECT 'patient_box_summaries', 'overview', count(*) FROM patient_box_summaries
UNION ALL SELECT 'respiratory_kpis', 'respiratory', count(*) FROM respiratory_kpis
UNION ALL SELECT 'vital_histograms', 'respiratory', count(*) FROM vital_histograms
UNION ALL SELECT 'patient_rankings', 'respiratory', count(*) FROM patient_rankings
UNION ALL SELECT 'patient_drilldown', 'temporal', count(*) FROM patient_drilldown
UNION ALL SELECT 'cohort_hourly_trend', 'temporal', count(*) FROM cohort_hourly_trend
UNION ALL SELECT 'completeness_report', 'quality', count(*) FROM completeness_report
UNION ALL SELECT 'quality_flag_counts', 'quality', count(*) FROM quality_flag_counts
UNION ALL SELECT 'spo2_outlier_summary', 'quality', count(*) FROM spo2_outlier_summary
UNION ALL SELECT 'outcome_ttest', 'statistics', count(*) FROM outcome_ttest
UNION ALL SELECT 'correlation_matrix', 'statistics', count(*) FROM correlation_matrix
UNION ALL SELECT 'top_correlations', 'statistics', count(*) FROM top_correlations
