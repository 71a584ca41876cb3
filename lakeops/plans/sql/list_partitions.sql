SELECT DISTINCT year, month, 'year=' || year || '/month=' || month AS spec FROM payroll
