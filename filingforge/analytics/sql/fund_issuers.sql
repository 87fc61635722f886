-- uses: stg_companies
SELECT fund_code, fund_name, security_type, filer_code, issuer_name, filer_name, corporate_number, listing_status,
    capital, count(*) OVER (PARTITION BY filer_code) AS manager_fund_count
FROM raw_funds JOIN stg_companies USING (filer_code)
