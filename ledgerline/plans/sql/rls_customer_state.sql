-- Customer dimension rows visible to user VA with role ANALYST: state code equal to the user name.
SELECT * FROM dim_customers_scd2 WHERE state_code = 'VA'
