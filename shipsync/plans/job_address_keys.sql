SELECT dj_job_key,
       'J-' || trim(dj_job_address_line1, ' ') || trim(dj_job_address_line2, ' ') || trim(dj_job_city, ' ')
            || trim(dj_job_county, ' ') || trim(dj_job_state_province_code, ' ') || trim(dj_job_country_code, ' ')
            || trim(dj_job_postal_code, ' ') AS job_address_key
FROM dim_job
