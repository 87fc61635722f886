-- uses: stg_financial_facts
SELECT * FROM stg_financial_facts WHERE sec_code IN ('A0010', 'A0020')
