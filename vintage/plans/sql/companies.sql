-- Companies: one row per staged ticker with cik, latest name and sector.
select s.ticker, max(s.cik) as cik,
    arg_max(s.entity_name, struct_pack(f := s.filed_date, a := s.accession_number, e := s.entity_name)) as company_name,
    any_value(u.sector) as sector
from staged_facts s
left join company_universe u on u.ticker = s.ticker
group by s.ticker
