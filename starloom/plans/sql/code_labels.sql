-- The label of each source code, as one row of maps.
SELECT
    MAP {'S': 'Single', 'M': 'Married'} AS marital_statuses,
    MAP {'F': 'Female', 'M': 'Male'} AS crm_genders,
    MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'} AS erp_genders,
    MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Toruing'} AS product_lines,
    MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States', '': 'n/a'} AS countries
