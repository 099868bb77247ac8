{{sales_kpis}}
