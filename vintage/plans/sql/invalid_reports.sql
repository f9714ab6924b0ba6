-- Raw rows that cannot be typed, once per broken rule.
with checked as (
    select *,
        period_start is not null and (not regexp_full_match(period_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            or try_strptime(period_start, '%Y-%m-%d') is null) as bad_ps,
        period_end is null or not regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            or try_strptime(period_end, '%Y-%m-%d') is null as bad_pe,
        filed_date is null or not regexp_full_match(filed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            or try_strptime(filed_date, '%Y-%m-%d') is null as bad_fd,
        value is null as bad_value
    from reported_facts
)
select ticker, cik, concept, unit, period_start, period_end, value, accession_number, form, filed_date,
    'bad_period_start' as reason from checked where bad_ps
union all
select ticker, cik, concept, unit, period_start, period_end, value, accession_number, form, filed_date,
    'bad_period_end' from checked where bad_pe
union all
select ticker, cik, concept, unit, period_start, period_end, value, accession_number, form, filed_date,
    'bad_filed_date' from checked where bad_fd
union all
select ticker, cik, concept, unit, period_start, period_end, value, accession_number, form, filed_date,
    'null_value' from checked where bad_value
