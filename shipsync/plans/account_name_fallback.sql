SELECT dcb_customer_billto_key,
       CASE WHEN trim(dcb_customer_name, ' ') = '' THEN dcb_oracle_customer_number
            ELSE trim(dcb_customer_name, ' ') END AS account_name
FROM dim_billto
