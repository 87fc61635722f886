-- uses: typed_listings
SELECT doc_id, fund_code, submit_date, fund_name, security_type, issuer_name
FROM typed_listings JOIN raw_funds USING (fund_code)
