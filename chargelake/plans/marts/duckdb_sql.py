"""DuckDB reference queries for the mart jobs. Tests compare each job's output against them."""

HOSPITAL_SUMMARY_SQL = """
SELECT hospital_id, hospital_name, count(*) AS num_services, avg(standard_charge_gross) AS avg_gross_charge,
       avg(standard_charge_discounted_cash) AS avg_cash_price,
       avg(standard_charge_negotiated_dollar) AS avg_negotiated_rate, avg(estimated_amount) AS avg_estimated_paid
FROM wh_charge JOIN wh_hospital USING (hospital_id) GROUP BY ALL
"""

PROCEDURE_SUMMARY_SQL = """
SELECT cpt_code, description, count(DISTINCT f.hospital_id) AS num_hospitals_offering,
       avg(standard_charge_gross) AS avg_gross_charge, avg(standard_charge_negotiated_dollar) AS avg_negotiated_rate,
       stddev_samp(standard_charge_negotiated_dollar) AS stddev_negotiated
FROM wh_charge f JOIN wh_procedure USING (code_id) GROUP BY ALL
"""

PAYER_SUMMARY_SQL = """
SELECT payer_name, plan_name, count(DISTINCT hospital_id) AS num_hospitals,
       avg(standard_charge_negotiated_dollar) AS avg_negotiated_dollar,
       avg(standard_charge_negotiated_percentage) AS avg_negotiated_pct
FROM wh_charge JOIN wh_plan USING (plan_id) GROUP BY ALL
"""

HOSPITAL_PROCEDURE_SQL = """
SELECT f.hospital_id, hospital_name, code_id, cpt_code, avg(standard_charge_gross) AS avg_gross_charge,
       avg(standard_charge_negotiated_dollar) AS avg_negotiated_rate
FROM wh_charge f JOIN wh_hospital USING (hospital_id) JOIN wh_procedure USING (code_id) GROUP BY ALL
"""

SETTING_SUMMARY_SQL = """
SELECT setting_id, setting, count(DISTINCT hospital_id) AS num_hospitals,
       avg(standard_charge_gross) AS avg_gross_charge,
       avg(standard_charge_discounted_cash) AS avg_cash_price,
       avg(standard_charge_negotiated_dollar) AS avg_negotiated_rate
FROM wh_charge JOIN wh_setting USING (setting_id) GROUP BY ALL
"""

METHODOLOGY_SUMMARY_SQL = """
SELECT standard_charge_methodology AS methodology, count(*) AS num_records,
       avg(standard_charge_negotiated_dollar) AS avg_negotiated_rate, avg(estimated_amount) AS avg_estimated_paid
FROM wh_charge GROUP BY ALL
"""

_MART_GROUPS = {
    "hospital_summary": "JOIN wh_hospital USING (hospital_id) GROUP BY hospital_id",
    "procedure_summary": "JOIN wh_procedure USING (code_id) GROUP BY cpt_code, description",
    "payer_summary": "JOIN wh_plan USING (plan_id) GROUP BY payer_name, plan_name",
    "hospital_procedure": "JOIN wh_hospital USING (hospital_id) JOIN wh_procedure USING (code_id)"
    " GROUP BY wh_charge.hospital_id, code_id",
    "setting_summary": "JOIN wh_setting USING (setting_id) GROUP BY setting_id",
    "methodology_summary": "GROUP BY standard_charge_methodology",
}

CONTROL_TOTALS_SQL = "UNION ALL".join(f"""
SELECT '{mart}' AS mart, count(*) AS n_rows, coalesce(sum(n), 0)::BIGINT AS n_facts, avg(rate) AS mean_of_rates
FROM (SELECT count(*) AS n, avg(standard_charge_negotiated_dollar) AS rate FROM wh_charge {grouping})
""" for mart, grouping in _MART_GROUPS.items())

_HOSPITAL = "hospital_name, hospital_location, last_updated_on"
_FACT = f"{_HOSPITAL}, cpt_code, description, payer_name, plan_name, setting"
_TABLE_GRAINS = {
    ("warehouse", "dim_hospital"): f"{_HOSPITAL} FROM stage_charges",
    ("warehouse", "dim_procedure"): "cpt_code, description FROM stage_charges",
    ("warehouse", "dim_payer"): "payer_name FROM stage_charges",
    ("warehouse", "dim_plan"): "payer_name, plan_name FROM stage_charges",
    ("warehouse", "dim_setting"): "setting FROM stage_charges",
    ("warehouse", "dim_methodology"): "standard_charge_methodology FROM stage_charges",
    ("warehouse", "fact_charge"): f"{_FACT} FROM stage_charges",
    ("gold", "hospital_summary"): f"{_HOSPITAL} FROM stage_charges",
    ("gold", "procedure_summary"): "cpt_code, description FROM stage_charges",
    ("gold", "payer_summary"): "payer_name, plan_name FROM stage_charges",
    (
        "gold",
        "hospital_procedure",
    ): f"{_HOSPITAL}, cpt_code, description FROM stage_charges",
    ("gold", "setting_summary"): "setting FROM stage_charges",
    ("gold", "methodology_summary"): "standard_charge_methodology FROM stage_charges"
    f" QUALIFY row_number() OVER (PARTITION BY {_FACT} ORDER BY load_id, line_no) = 1",
}

REGISTERED_ROW_COUNTS_SQL = "UNION ALL".join(f"""
SELECT '{database}' AS database_name, '{table}' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT {grain})
""" for (database, table), grain in _TABLE_GRAINS.items())
