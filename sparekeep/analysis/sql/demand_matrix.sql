SELECT *
FROM (SELECT part_id, date_trunc('month', sale_date)::DATE AS sale_month,
             strftime(sale_date, 'd%d') AS cell, quantity
      FROM $fill_demand_gaps)
PIVOT (max(quantity) FOR cell IN (
    'd01', 'd02', 'd03', 'd04', 'd05', 'd06', 'd07', 'd08', 'd09', 'd10', 'd11',
    'd12', 'd13', 'd14', 'd15', 'd16', 'd17', 'd18', 'd19', 'd20', 'd21', 'd22',
    'd23', 'd24', 'd25', 'd26', 'd27', 'd28', 'd29', 'd30', 'd31'))
