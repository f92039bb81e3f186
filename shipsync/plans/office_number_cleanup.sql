SELECT dsco_sales_channel_office_key,
       CASE WHEN lower(rtrim(dsco_office_number, ' ')) = 'unknown' THEN '' ELSE dsco_office_number END AS office_number
FROM dim_sales_office
