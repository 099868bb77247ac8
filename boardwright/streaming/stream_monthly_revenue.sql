{{monthly_revenue}}
