-- The line usage typed by its declared schema: fourteen 32-bit floats, NULL when not a number.
SELECT state,
       account,
       area_code,
       phone_number,
       international_plan,
       voice_mail_plan,
       TRY_CAST(number_vmail_messages AS FLOAT) AS number_vmail_messages,
       TRY_CAST(total_day_minutes AS FLOAT) AS total_day_minutes,
       TRY_CAST(total_day_calls AS FLOAT) AS total_day_calls,
       TRY_CAST(total_day_charge AS FLOAT) AS total_day_charge,
       TRY_CAST(total_eve_minutes AS FLOAT) AS total_eve_minutes,
       TRY_CAST(total_eve_calls AS FLOAT) AS total_eve_calls,
       TRY_CAST(total_eve_charge AS FLOAT) AS total_eve_charge,
       TRY_CAST(total_night_minutes AS FLOAT) AS total_night_minutes,
       TRY_CAST(total_night_calls AS FLOAT) AS total_night_calls,
       TRY_CAST(total_night_charge AS FLOAT) AS total_night_charge,
       TRY_CAST(total_intl_minutes AS FLOAT) AS total_intl_minutes,
       TRY_CAST(total_intl_calls AS FLOAT) AS total_intl_calls,
       TRY_CAST(total_intl_charge AS FLOAT) AS total_intl_charge,
       TRY_CAST(number_customer_service_calls AS FLOAT) AS number_customer_service_calls,
       churn
FROM line_usage
